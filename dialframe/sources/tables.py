"""The service's input tables, read with their declared schemas."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dialframe.session import configure_session
from dialframe.sources.files import HadoopPath
from dialframe.sources.schemas import SCHEMAS, validate_schema, parse


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read Parquet with a declared schema, raising on missing columns that Spark would otherwise fill with nulls."""
    validate_schema(
        _read_parquet_schema(spark, path, HadoopPath(spark, path).modified_at()),
        parse(ddl),
        path,
    )
    return spark.read.schema(ddl).parquet(path)


@lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, path: str, modified_at: int
) -> StructType:
    """Return the Parquet schema, cached by path and modification time because reading a footer runs a Spark job."""
    return spark.read.parquet(path).schema


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The ``{name}`` table.")


class Tables:
    """Input tables for all operators, loaded lazily from ``<folder>/<table>.parquet``.

    To use another source, pass a DataFrame by table name, as in ``Tables(spark, folder, dj=spark.table("crm.dj"))``.
    """

    jobs = _table_property("dj")
    questions = _table_property("question")
    question_links = _table_property("app_question_staff")
    dictionary = _table_property("question_answer_locale")
    code_book = _table_property("code_book")
    records = _table_property("dj_record")
    details = _table_property("dj_record_ext")
    answers = _table_property("question_answer")
    staged = _table_property("import_phones")
    black_list = _table_property("black_list")
    activity = _table_property("stat_activity")
    log_calls = _table_property("log_calls")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self.spark = configure_session(spark)
        self._folder = folder
        self._given = overrides
        self._frames = {}
        for name, df in overrides.items():
            schema = parse(SCHEMAS[name])
            validate_schema(df.schema, schema, name)
            self._frames[name] = df.select(*schema.names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None:
                raise KeyError(f"Neither a folder nor a DataFrame was given for {name}")
            self._frames[name] = read_table(
                self.spark, f"{self._folder}/{name}.parquet", SCHEMAS[name]
            )
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        path_exists = (
            self._folder is not None
            and HadoopPath(self.spark, f"{self._folder}/{name}.parquet").exists()
        )
        return name in self._frames or path_exists

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden. Tables in the folder are reloaded to pick up new files."""
        return Tables(self.spark, self._folder, **{**self._given, **overrides})
