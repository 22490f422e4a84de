"""Session helpers: a local session for scripts and tests, and lineage cutting for iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE for runtime re-planning (coalescing small shuffles,
# splitting skewed join partitions) and UTC so dates and timestamps print the same everywhere.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "hiermatch") -> SparkSession:
    """Build (or reuse) a local session with the package defaults.

    ``checkpoint_dir`` is only applied when the session does not already name one; on a
    cluster it must be a shared folder (``spark.checkpoint.dir``).
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Make the session's ``spark.checkpoint.dir`` the checkpoint folder; use ``fallback`` only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    chosen = configured or fallback
    if chosen and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(chosen)
    return spark.sparkContext.getCheckpointDir() or chosen


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so iterative plans stay short.

    A reliable checkpoint survives executor loss. Without a configured folder the frame is
    persisted (memory, spilling to disk) and materialised instead: later rounds read the stored
    blocks, and a lost block is recomputed from lineage, so results stay correct.
    """
    spark = df.sparkSession
    if ensure_checkpoint_dir(spark) is None:
        from pyspark import StorageLevel
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    return df.checkpoint(eager=True)


class RoundState:
    """Holds the state of an iterative job between rounds.

    Each round's state is persisted (memory, spilling to disk) so the next round reads it
    instead of recomputing it; every ``checkpoint_every`` rounds it is written to the reliable
    checkpoint folder, which cuts the lineage so plans stay short and lost executors only cost
    the rounds since the last checkpoint.
    """

    def __init__(self, checkpoint_every: int = 4):
        self.checkpoint_every = checkpoint_every
        self.rounds = 0
        self._held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        from pyspark import StorageLevel
        self.rounds += 1
        if self.checkpoint_every and self.rounds % self.checkpoint_every == 0:
            kept = cut_lineage(df)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(kept)
        return kept

    def release(self, keep_last: int = 2) -> None:
        """Unpersist all but the newest ``keep_last`` held frames."""
        while len(self._held) > keep_last:
            self._held.pop(0).unpersist(blocking=False)

    def close(self) -> None:
        for df in self._held:
            df.unpersist(blocking=False)
        self._held.clear()
