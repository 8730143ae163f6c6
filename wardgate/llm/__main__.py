"""Entry point for ``python -m wardgate.llm JOB --input-dir FOLDER``."""

from wardgate.cli import main
from wardgate.llm.jobs import JOBS

if __name__ == "__main__":
    main(
        jobs=JOBS,
        program="wardgate.llm",
        purpose="Prepare a text corpus for training language models.",
    )
