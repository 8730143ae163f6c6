"""Track the requests a job has processed so that reruns are idempotent."""

from pyspark.sql import DataFrame

from wardgate.operators.validate import is_valid
from wardgate.sources.store import Files, Store


class Journal:
    """Log of processed requests, stored in ``accepted_<name>`` and ``refused_<name>`` (with rejection reasons)."""

    def __init__(self, store: Store, name: str) -> None:
        self.store, self.name = store, name
        self.accepted = f"accepted_{name}"
        self.refused = f"refused_{name}"

    def read(self) -> DataFrame:
        """Return all requests processed so far."""
        return self.store.read(
            self.store.files(self.accepted) + self.store.files(self.refused)
        )

    def unseen(self, requests: DataFrame) -> DataFrame:
        """Return the requests that have not been processed yet."""
        return (
            requests.join(self.read(), "change_id", "anti")
            if self.accepted in self.store
            else requests
        )

    def write(self, validated_df: DataFrame) -> tuple[Files, Files]:
        """Write the accepted and rejected requests without publishing them."""
        return self.store.write_judged(self.name, validated_df, is_valid())

    def entries(self, accepted_files: Files, rejected_files: Files) -> dict[str, Files]:
        """Map each journal table to the files to append when the data changes are published."""
        return {self.accepted: accepted_files, self.refused: rejected_files}
