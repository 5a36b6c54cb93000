"""Leave out test activity while the lookup answers are still arriving.

Activities and lookup attempts arrive as two streams, either of them any time ahead
of the other.  A record waits until its user's answer is decided and is then passed
on as kept or dropped.  No watermark can bound that wait, so the waiting records and
the answers are kept as tables instead of join state, and leave the former once decided.

Each micro-batch puts one folder in place by a single rename, so readers see all of
it or nothing.  A batch repeated after a stop is skipped if its folder is there.  An
``added-<n>`` folder holds what changed in batch n; a ``whole-<n>`` folder, written
every ``WHOLE_EVERY`` batches, holds all answers and all waiting records, so that a
batch never reads further back than to the last of these.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally import schemas
from daytally.operators.exclusions import exclude_activity_types, touches_period
from daytally.operators.normalize import close_open_activities, default_activity_type
from daytally.operators.periods import with_period_bounds
from daytally.sinks.swaps import move, names
from daytally.sources.lookups import decide_lookups
from daytally.sources.tables import guarded

KEPT, DROPPED, WAITING = "kept", "dropped", "waiting"
WHOLE_EVERY = 20

RECORD_COLUMNS = schemas.ACTIVITY_HISTORY.fieldNames()
_ANSWERS = "userId string, environment string, fromMs long, untilMs long, batch long"


def first_answers(attempts: DataFrame) -> DataFrame:
    """The test period of each user with a deciding attempt: userId, environment, fromMs, untilMs.

    The last three are null for a user without a test environment.  A missing or
    malformed date fails the job.
    """
    decided = decide_lookups(attempts).where("request_id IS NOT NULL")
    found = with_period_bounds(decided.where("found")).drop("activeFrom", "activeUntil")
    return found.unionByName(decided.where("NOT found").select("userId"), allowMissingColumns=True)


def _finished(spark: SparkSession, folder: str) -> dict[int, str]:
    return {int(name.split("-")[1]): name for name in names(spark, folder)}


def _since_whole(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the last batch that wrote all answers and waiting records, and of those after it."""
    finished = _finished(spark, folder)
    whole = max((number for number, name in finished.items() if name.startswith("whole")), default=0)
    return [name for number, name in finished.items() if number >= whole]


def _answers(spark: SparkSession, folder: str) -> DataFrame:
    paths = [f"{folder}/{name}/answers" for name in _since_whole(spark, folder)]
    return spark.read.schema(_ANSWERS).parquet(*paths) if paths else spark.createDataFrame([], _ANSWERS)


def _records(spark: SparkSession, folder: str, batches: Iterable[str], outcome: str) -> DataFrame:
    """The records that some batches wrote with an outcome."""
    part = f"outcome={outcome}"
    written = (f"{folder}/{name}/records" for name in batches)
    paths = [f"{path}/{part}" for path in written if part in names(spark, path)]
    schema = schemas.ACTIVITY_HISTORY
    records = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return records.withColumn("outcome", F.lit(outcome))


def _judge(records: DataFrame, answers: DataFrame, how: str) -> DataFrame:
    """Filled records with their outcome under their user's answer."""
    answer = answers.select("userId", F.struct("environment", "fromMs", "untilMs").alias("_answer"))
    in_test = (F.col("environment") == F.col("_answer.environment")) & touches_period(
        F.col("startTimestamp"), F.col("endTimestamp"), F.col("_answer")
    )
    outcome = F.when(F.col("_answer").isNull(), WAITING).when(in_test, DROPPED).otherwise(KEPT)
    return records.join(answer, "userId", how).select(*RECORD_COLUMNS, outcome.alias("outcome"))


def add_arrivals(records: DataFrame, attempts: DataFrame, folder: str, batch: int) -> None:
    """Judge new records, and the waiting ones whose user's answer the new attempts decide.

    ``records`` are activities with a record_id, without those of an excluded type;
    ``attempts`` are lookup attempts, those of a user in ascending order over the batches.
    """
    spark = records.sparkSession
    last = max(_finished(spark, folder), default=-1)
    if batch == last:
        return
    if batch != last + 1:
        raise ValueError(f"{folder} ends with batch {last}, so batch {batch} is from another checkpoint")

    whole = batch % WHOLE_EVERY == 0
    staged = f"{folder.rstrip('/')}.unfinished/{uuid.uuid4().hex}"
    known = _answers(spark, folder)
    found = first_answers(attempts).withColumn("batch", F.lit(batch).cast("long")).join(known, "userId", "left_anti")
    (found.unionByName(known) if whole else found).write.parquet(f"{staged}/answers")
    written = spark.read.schema(_ANSWERS).parquet(f"{staged}/answers")

    filled = close_open_activities(default_activity_type(records))
    waiting = _records(spark, folder, _since_whole(spark, folder), WAITING)
    if whole:
        waiting = waiting.join(known, "userId", "left_anti")
    new_judged = _judge(filled, written if whole else known.unionByName(written), "left")
    # The users answered in this batch had no answer before, so all their earlier records still wait.
    old_judged = _judge(waiting, written.where(F.col("batch") == batch), "left" if whole else "inner")
    new_judged.unionByName(old_judged).write.partitionBy("outcome").parquet(f"{staged}/records")
    move(spark, staged, f"{folder}/{'whole' if whole else 'added'}-{batch}")


def read_passed_on(spark: SparkSession, folder: str) -> DataFrame:
    """The records decided so far, each once: filled, with outcome ``kept`` or ``dropped``."""
    batches = _finished(spark, folder).values()
    return _records(spark, folder, batches, KEPT).unionByName(_records(spark, folder, batches, DROPPED))


def read_waiting(spark: SparkSession, folder: str) -> DataFrame:
    """The records whose user has no deciding answer yet: filled, with outcome ``waiting``."""
    records = _records(spark, folder, _since_whole(spark, folder), WAITING)
    return records.join(_answers(spark, folder), "userId", "left_anti").select(*RECORD_COLUMNS, "outcome")


def start_live_exclusion(
    spark: SparkSession,
    records_folder: str,
    attempts_folder: str,
    folder: str,
    checkpoint: str,
    *,
    excluded_types: Iterable[str] = (),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Judge the activities arriving in one folder by the lookup attempts arriving in another.

    The results in ``folder`` and the progress in ``checkpoint`` belong together.
    ``max_files_per_trigger`` holds for each of the two sources.
    """

    def arriving(path: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    records = arriving(records_folder, schemas.ACTIVITY_HISTORY).select(*[guarded(name) for name in RECORD_COLUMNS])
    records = exclude_activity_types(records, excluded_types).select(F.struct(*RECORD_COLUMNS).alias("record"))
    attempts = arriving(attempts_folder, schemas.ENV_LOOKUP).select(F.struct("*").alias("attempt"))

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            new_records = batch.where("record IS NOT NULL").select("record.*")
            add_arrivals(new_records, batch.where("attempt IS NOT NULL").select("attempt.*"), folder, batch_id)
        finally:
            batch.unpersist()

    both = records.unionByName(attempts, allowMissingColumns=True)
    return both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(availableNow=True).start()
