"""Register a store's tables in the Spark catalog so they can be queried with SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnotnull

from wardgate.model import Model
from wardgate.operators.conform import conform_to_schema
from wardgate.operators.frames import (
    ITEM,
    TableProvider,
    label_items,
    stack_projections,
)
from wardgate.session import run_parents_first
from wardgate.sources.store import Files, Store


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_tables(
    store: Store, model: Model, namespace: str, source_tables: TableProvider
) -> None:
    """Write every table in the model, parents first, cast but not validated, and register it in the namespace.

    Tables missing from ``source_tables`` are created empty. The catalog tables are external: a rerun
    writes new directories and updates the table locations, so it neither duplicates nor deletes rows.
    """
    spark = store.spark

    def write_table(name: str) -> Files:
        df = source_tables[name] if name in source_tables else spark.range(0)
        return store.write(
            name, conform_to_schema(df, model[name]).select(model[name].columns)
        )

    files_by_table = run_parents_first(spark, model, model.names, write_table)
    store.publish(
        replace={f"{namespace}/{name}": files for name, files in files_by_table.items()}
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {{root}}",
        root=store.folder.path,
    )
    for name, files in files_by_table.items():
        qualified_name = _quote_identifier(namespace, name)
        location = store.folder.child(files.folders[0])
        if spark.catalog.tableExists(qualified_name):
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {{location}}",
                location=location,
            )
        else:
            spark.catalog.createTable(qualified_name, location, "parquet", files.schema)


def describe_tables(store: Store, model: Model, namespace: str) -> DataFrame:
    """Return schema metadata and total and non-null row counts for each column of the model's catalog tables."""
    tables = {
        name: store.spark.table(_quote_identifier(namespace, name))
        for name in model.names
    }
    metadata = []
    for table in model:
        required_cols = {field.name for field in table.fields if field.required}
        key_cols = table.columns[: table.key_size]
        level = model.level(table.name)
        for position, (name, data_type) in enumerate(
            tables[table.name].dtypes, start=1
        ):
            metadata.append(
                (
                    table.name,
                    name,
                    position,
                    data_type,
                    name in required_cols,
                    name in key_cols,
                    level,
                )
            )
    counts = (
        stack_projections(
            tables,
            [
                (table_name, {"filled": isnotnull(name)})
                for table_name, name, *_ in metadata
            ],
        )
        .groupBy(ITEM)
        .agg(count("*").alias("table_rows"), count_if("filled").alias("filled_rows"))
    )
    metadata_schema = (
        "table_name string, column_name string, column_position int, data_type string, "
        "is_required boolean, in_primary_key boolean, load_level int"
    )
    return label_items(counts, metadata_schema, metadata, keep_all=True).fillna(0)
