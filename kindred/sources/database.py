"""LSH bucket index stored in a SQL database table and accessed over JDBC.

Tasks never write directly to the index, because a task that fails just after committing is retried. Instead,
they write unique rows to a staging table, and a single database transaction deduplicates and inserts them.
Each write is therefore applied exactly once, and atomically if the database supports transactions.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from kindred.plans import pruning
from kindred.plans.scratch import materialize
from kindred.session import is_local_mode
from kindred.settings import DEFAULT_BANDING, Banding
from kindred.sources.stored_index import BUCKET_COLUMNS, INDEX_SORT_COLUMNS

# Spark config key for the JDBC URL of the serving database.
URL_CONFIG_KEY = "spark.kindred.database.url"


def get_database_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to an embedded Derby database in local mode only."""
    if configured_url := spark.conf.get(URL_CONFIG_KEY, None):
        return configured_url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_CONFIG_KEY} to a database that all executors can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return "jdbc:derby:memory:kindred;create=true"


@dataclass(frozen=True)
class DatabaseIndex:
    """An index table at a JDBC `url`, accessed by at most `connections` concurrent tasks.

    The table does not store its `banding`. `options` are passed to Spark's JDBC source. A new table gets a
    secondary index on band and hash, unless `createTableOptions` is set to define a database-specific key.
    Writes and large lookups require permission to create and drop a staging table in the same schema.
    """

    spark: SparkSession
    url: str = field(repr=False)
    banding: Banding = DEFAULT_BANDING
    table: str = "lsh_buckets"
    connections: int = 8
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def _options(self, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            **self.options,
        }

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        write_options = {
            "batchsize": "10000",
            "createTableColumnTypes": "bucket_hash VARCHAR(255)",
        }
        df.write.format("jdbc").options(**write_options | self._options(table)).save(
            mode=mode
        )

    def _load(self, table: str) -> DataFrame:
        partition_options = {
            "partitionColumn": "band_id",
            "lowerBound": "0",
            "upperBound": str(self.banding.bands),
        }
        reader = self.spark.read.format("jdbc").option("fetchsize", 10_000)
        return reader.options(**partition_options | self._options(table)).load()

    def _quoted(self, columns: Sequence[str]) -> list[str]:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return [dialect.quoteIdentifier(name) for name in columns]

    def _transaction(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection, ExitStack() as stack:
            if supports_transactions := connection.getMetaData().supportsTransactions():
                connection.setAutoCommit(False)
                stack.callback(connection.rollback)
            for statement in statements:
                connection.createStatement().execute(statement)
            if supports_transactions:
                connection.commit()

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write each row at least once to a new staging table, yield the table name, and drop the table on exit."""
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        self._save(df.limit(0), staging_table, "errorifexists")
        try:
            self._save(
                df.repartition(self.connections, *df.columns), staging_table, "append"
            )
            yield staging_table
        finally:
            self._transaction(f"DROP TABLE {staging_table}")

    def _exists(self) -> bool:
        # JDBC has no portable table existence check. Unrelated errors resurface when the table is created.
        with suppress(Py4JJavaError):
            return bool(self.read().columns)
        return False

    def _create(self, entries: DataFrame) -> None:
        self._save(
            entries.select(*INDEX_SORT_COLUMNS).limit(0), self.table, "errorifexists"
        )
        if "createTableOptions" not in self.options:
            table_name = self.table.rpartition(".")[2]
            columns = ", ".join(self._quoted(BUCKET_COLUMNS))
            self._transaction(
                f"CREATE INDEX {table_name}_by_bucket ON {self.table} ({columns})"
            )

    def _insert(self, entries: DataFrame, *pre_statements: str) -> None:
        if not self._exists():
            self._create(entries)
        numbered_df = (
            entries.groupBy(*INDEX_SORT_COLUMNS)
            .count()
            .selectExpr(*INDEX_SORT_COLUMNS, "explode(sequence(1, count)) AS nth")
        )
        columns, staging_columns = (
            ", ".join(self._quoted(names))
            for names in (INDEX_SORT_COLUMNS, numbered_df.columns)
        )
        with self._staged(numbered_df) as staging_table:
            dedup_query = f"SELECT {columns} FROM (SELECT DISTINCT {staging_columns} FROM {staging_table}) staged"
            self._transaction(
                *pre_statements, f"INSERT INTO {self.table} ({columns}) {dedup_query}"
            )

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the table with `entries`, creating it if it does not exist."""
        self._insert(entries, f"DELETE FROM {self.table} WHERE 1 = 1")

    def append(self, entries: DataFrame) -> None:
        """Insert entries, including duplicates, creating the table if it does not exist."""
        self._insert(entries)

    def read(self) -> DataFrame:
        """Read all entries, partitioned by band. Filters on the result are pushed down to the database."""
        return self._load(self.table)

    def lookup(self, keys_df: DataFrame, max_keys: int) -> DataFrame:
        """Return the entries for the given bucket keys (at most `max_keys`), filtering by key in the database."""
        if max_keys <= pruning.FILTER_KEYS:
            return pruning.prune_by_keys(
                self.read(), keys_df.select(*BUCKET_COLUMNS), max_keys
            )
        key_columns = self._quoted(BUCKET_COLUMNS)
        join_condition = " AND ".join(
            f"entries.{name} = wanted.{name}" for name in key_columns
        )
        with self._staged(keys_df.select(*BUCKET_COLUMNS).distinct()) as staging_table:
            keys_subquery = f"(SELECT DISTINCT {', '.join(key_columns)} FROM {staging_table}) wanted"
            lookup_subquery = f"(SELECT entries.* FROM {keys_subquery} JOIN {self.table} entries ON {join_condition}) looked_up"
            return materialize(self._load(lookup_subquery))

    def take(self, keys_df: DataFrame, limit: int) -> list[dict]:
        """Collect up to `limit` entries for a small set of bucket keys."""
        return [
            row.asDict() for row in self.lookup(keys_df, keys_df.count()).take(limit)
        ]
