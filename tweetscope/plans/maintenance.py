"""Stored tables kept current run after run: merges, upserts and incremental ingest.

Each `*_run` function is one run of a maintenance job: it reads what is
new, merges it into the stored table under `root` and commits atomically
(see `tweetscope.operators.tables`).  A run that stops part-way commits
nothing, so it can simply be started again.  Each `read_*` function returns
the current table.

The job functions that take (spark, tables_dir) show a table's life over the
capture: they create a new stored table under the session's shared folder,
apply the capture in the runs a daily schedule would make (by arrival day,
with the last run replaying one day already merged, as a restarted job would)
and return the table read back.  The result is the same for any split into
runs, which the tests check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetscope.functions.time import utc_day
from tweetscope.operators import upserts as up
from tweetscope.operators.activity import apply_delete_notices as remove_deleted
from tweetscope.operators.activity import deleted_tweet_ids
from tweetscope.operators.ingest import ingest_tweets, validate_records
from tweetscope.operators.retweets import most_retweeted_from_tweets
from tweetscope.operators.tables import commit, commit_count, read_part
from tweetscope.operators.words import word_frequency_by_day
from tweetscope.plans.common import lines, stored, tweets
from tweetscope.schema import OK, TWEET_COLUMNS
from tweetscope.session import run_folder
from tweetscope.sources.tables import read_table

# Appended folders a merge-on-read table may gather before a run compacts it.
COMPACT_AFTER = 8

_TWEET_TYPES = {
    "line_id": T.LongType(),
    "tweet_id": T.LongType(),
    "text": T.StringType(),
    "user_id": T.LongType(),
    "user_name": T.StringType(),
    "language": T.StringType(),
    "followers_count": T.LongType(),
    "is_retweet": T.BooleanType(),
    "retweeted_user_id": T.LongType(),
    "retweeted_tweet_id": T.LongType(),
    "retweeted_user_name": T.StringType(),
    "timestamp_ms": T.LongType(),
    "retweeted_text": T.StringType(),
    "arrived_at": T.TimestampType(),
    "file_name": T.StringType(),
    "day": T.DateType(),
}


def _schema(columns: list[str], extra: dict[str, T.DataType] | None = None) -> T.StructType:
    types = {**_TWEET_TYPES, **(extra or {})}
    return T.StructType([T.StructField(c, types[c]) for c in columns])


UPSERT_COLUMNS = ["line_id", *TWEET_COLUMNS, "arrived_at"]
INCREMENTAL_COLUMNS = ["line_id", *TWEET_COLUMNS, "file_name"]
PARTITIONED_COLUMNS = ["line_id", *TWEET_COLUMNS, "day"]
_LEDGER_LINES = T.StructType([T.StructField("line_id", T.LongType())])
_LEDGER_FILES = T.StructType([T.StructField("file_name", T.StringType())])
_ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("tweets", T.LongType()),
        T.StructField("first_seen_ms", T.LongType()),
        T.StructField("last_seen_ms", T.LongType()),
        T.StructField("profile_line_id", T.LongType()),
    ]
)
_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
    ]
)
_DAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


# Runs over the capture ----------------------------------------------------


def last_day(df: DataFrame, ts_column: str) -> dt.date | None:
    """The last UTC date of a timestamp column: one aggregate value."""
    return df.select(F.max(F.to_date(ts_column)).alias("d")).first()["d"]


def daily_runs(df: DataFrame, ts_column: str) -> list[DataFrame]:
    """Split rows into the runs of a daily schedule: all before the last day,
    then the last two days (one of them already applied, as by a restart).
    Together the runs cover every row."""
    last = last_day(df, ts_column)
    if last is None:
        return [df]
    day = F.to_date(F.col(ts_column))
    return [df.where(day < F.lit(last)), df.where(day >= F.lit(last - dt.timedelta(days=1)))]


def merge_batch(
    spark: SparkSession,
    root: str,
    part: str,
    schema: T.StructType,
    batch: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    ledger: dict[str, DataFrame],
) -> None:
    """Add a batch's aggregates to a stored table, with the ledger of the lines they come from.

    They are appended as they are, so a run costs what its batch does; readers
    merge them.  Every COMPACT_AFTER folders a run merges the whole table.
    """
    if commit_count(spark, root, part) >= COMPACT_AFTER:
        merged = merge(read_part(spark, root, part, schema).unionByName(batch))
        commit(spark, root, replace={part: merged}, append=ledger)
    else:
        commit(spark, root, append={part: batch} | ledger)


def not_applied(spark: SparkSession, root: str, ledger: str, batch: DataFrame) -> DataFrame:
    """The lines of a batch that the table's ledger doesn't hold.

    Line ids grow with arrival, so a batch spans a narrow range of them, and
    only that range of the ledger is read.
    """
    first, last = batch.agg(F.min("line_id"), F.max("line_id")).first()
    near = read_part(spark, root, ledger, _LEDGER_LINES).where(F.col("line_id").between(first, last))
    return up.not_yet_applied(batch, near, "line_id")


# upsert_tweets ------------------------------------------------------------


def read_upserted_tweets(spark: SparkSession, root: str) -> DataFrame:
    """The upserted tweet table: one row per tweet id, first capture winning."""
    stored = read_part(spark, root, "tweets", _schema(UPSERT_COLUMNS))
    if commit_count(spark, root, "tweets") <= 1:
        return stored
    return up.first_capture_per_tweet(stored)


def upsert_tweets_run(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Merge a batch of tweets (UPSERT_COLUMNS) into the table at `root`.

    Only rows that beat the stored ones are written, as an appended folder;
    readers pick the first capture across folders.  Every COMPACT_AFTER
    folders a run rewrites the table as one folder instead.
    """
    batch = batch.select(*UPSERT_COLUMNS)
    if commit_count(spark, root, "tweets") >= COMPACT_AFTER:
        stored = read_part(spark, root, "tweets", _schema(UPSERT_COLUMNS))
        merged = up.first_capture_per_tweet(stored.unionByName(batch))
        commit(spark, root, replace={"tweets": merged})
        return
    stored_keys = read_part(spark, root, "tweets", _schema(UPSERT_COLUMNS)).select(
        "tweet_id", "arrived_at", "line_id"
    )
    commit(spark, root, append={"tweets": up.tweets_that_win(batch, stored_keys)})


def upsert_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets merged by tweet id, run by run: repeated captures leave one row."""
    root = run_folder(spark, "upsert_tweets")
    ingested = stored(tweets(spark, tables_dir, keep=("line_id", "arrived_at")), "tweets")
    for batch in daily_runs(ingested, "arrived_at"):
        upsert_tweets_run(spark, root, batch)
    return read_upserted_tweets(spark, root).select(*UPSERT_COLUMNS)


def most_retweeted_deduplicated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most retweeted job over tweets with repeated captures removed.

    Uses the same first-capture rule as the upserted tweet table, computed
    in one aggregate rather than through stored runs.
    """
    ingested = tweets(spark, tables_dir, keep=("line_id", "arrived_at"))
    return most_retweeted_from_tweets(up.first_capture_per_tweet(ingested), k=k)


# partitioned_tweet_table --------------------------------------------------


def write_partitioned_tweets(batch: DataFrame, root: str) -> None:
    """Write tweets partitioned by event day and language.

    Dynamic overwrite: only the (day, language) partitions present in the
    batch are replaced; all others stay as they are.  Rows are clustered by
    partition first so each task writes few files; adaptive execution splits
    the main language's day over several tasks.
    """
    out = batch.withColumn("day", utc_day(F.col("timestamp_ms"))).select(*PARTITIONED_COLUMNS)
    (
        out.hint("rebalance", "day", "language")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "language")
        .parquet(root)
    )


def read_partitioned_tweets(spark: SparkSession, root: str) -> DataFrame:
    """The partitioned tweet table, partition values typed as written.

    A tweet's language is never null, but a folder name can't hold an empty
    one: Spark stores and reads it as null.
    """
    table = spark.read.schema(_schema(PARTITIONED_COLUMNS)).parquet(root)
    return table.withColumn("language", F.coalesce("language", F.lit(""))).select(*PARTITIONED_COLUMNS)


def partitioned_tweet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tweet table written by day and language, its last day rewritten."""
    root = run_folder(spark, "partitioned_tweets")
    ingested = stored(tweets(spark, tables_dir), "tweets")
    write_partitioned_tweets(ingested, root)
    # A second run over the last event day's tweets replaces those
    # partitions only.
    dated = ingested.withColumn("_day", utc_day(F.col("timestamp_ms")))
    last = dated.select(F.max("_day").alias("d")).first()["d"]
    if last is not None:
        write_partitioned_tweets(dated.where(F.col("_day") == F.lit(last)).drop("_day"), root)
    return read_partitioned_tweets(spark, root)


# apply_delete_notices -----------------------------------------------------


def read_tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_part(spark, root, "tweets", _schema(["line_id", *TWEET_COLUMNS]))


def delete_tweets_run(spark: SparkSession, root: str, deleted_ids: DataFrame) -> None:
    """Remove every copy of the given tweet ids from the tweet table at `root`."""
    commit(spark, root, replace={"tweets": remove_deleted(read_tweets(spark, root), deleted_ids)})


def apply_delete_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tweet table after removing the tweets that delete notices name."""
    root = run_folder(spark, "tweet_table")
    classified = validate_records(lines(spark, tables_dir))
    needed = classified.where((F.col("status") == OK) | F.col("deleted_id").isNotNull())
    parsed = stored(needed.select("line_id", "status", "deleted_id", *TWEET_COLUMNS), "parsed_lines")
    kept = parsed.where(F.col("status") == OK).select("line_id", *TWEET_COLUMNS)
    commit(spark, root, replace={"tweets": kept})
    delete_tweets_run(spark, root, deleted_tweet_ids(parsed))
    return read_tweets(spark, root)


# account_upsert_from_tweets -----------------------------------------------


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The accounts table: one row per author of the tweets applied so far."""
    return up.merge_accounts(read_part(spark, root, "accounts", _ACCOUNT_SCHEMA)).select(*up.ACCOUNT_COLUMNS)


def account_upsert_run(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Merge the authors of a batch of tweets into the accounts table.

    Lines already applied (by line_id) are skipped, so a replayed batch
    leaves the table unchanged; the ledger of applied lines is committed
    with the table.
    """
    new = not_applied(spark, root, "applied_lines", batch)
    ledger = {"applied_lines": new.select("line_id")}
    merge_batch(spark, root, "accounts", _ACCOUNT_SCHEMA, up.account_partials(new), up.merge_accounts, ledger)


def account_upsert_from_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of tweet authors, each at its latest seen profile."""
    root = run_folder(spark, "accounts")
    ingested = tweets(spark, tables_dir, keep=("line_id", "arrived_at"))
    authors = stored(
        ingested.select("line_id", "arrived_at", "timestamp_ms", "user_id", "user_name", "followers_count"), "authors"
    )
    for batch in daily_runs(authors, "arrived_at"):
        account_upsert_run(spark, root, batch)
    return read_accounts(spark, root)


# latest_account_profiles --------------------------------------------------


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_part(spark, root, "profiles", _PROFILE_SCHEMA)


def latest_profiles_run(spark: SparkSession, root: str, lookups: DataFrame) -> None:
    """Upsert a batch of profile lookups: newer lookups replace older ones."""
    stored = read_part(spark, root, "profiles", _PROFILE_SCHEMA)
    commit(spark, root, replace={"profiles": up.merge_profiles(stored, lookups)})


def latest_account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per account from the periodic lookups."""
    root = run_folder(spark, "profiles")
    lookups = read_table(spark, tables_dir, "account_snapshots")
    for batch in daily_runs(lookups, "taken_at"):
        latest_profiles_run(spark, root, batch)
    return read_profiles(spark, root)


# daily_word_counts_merge --------------------------------------------------


def read_daily_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The per-day word counts of all lines merged so far."""
    return up.merge_counts(read_part(spark, root, "counts", _DAY_COUNTS_SCHEMA), ["day", "word"])


def daily_word_counts_run(spark: SparkSession, root: str, batch_lines: DataFrame) -> None:
    """Count the tokens of lines not merged before and add them to the table.

    The lines are ingested in drop mode; the ids of every line taken in the
    run (tweet or not) go to the ledger in the same commit as the counts.
    """
    new_lines = not_applied(spark, root, "merged_lines", batch_lines)
    counts = word_frequency_by_day(ingest_tweets(new_lines, on_error="drop")).select("day", "word", "n")
    merge = lambda rows: up.merge_counts(rows, ["day", "word"])
    ledger = {"merged_lines": new_lines.select("line_id")}
    merge_batch(spark, root, "counts", _DAY_COUNTS_SCHEMA, counts, merge, ledger)


def daily_word_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day word counts kept by merging each run's new lines into the table."""
    root = run_folder(spark, "daily_word_counts")
    for batch in daily_runs(lines(spark, tables_dir), "arrived_at"):
        daily_word_counts_run(spark, root, batch)
    return read_daily_word_counts(spark, root)


# incremental_ingest_tweets ------------------------------------------------


def read_incremental_tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_part(spark, root, "tweets", _schema(INCREMENTAL_COLUMNS))


def ready_files(capture_files: DataFrame, closed_before: dt.date | None = None) -> DataFrame:
    """Files the collectors have closed (before the date `closed_before`, if given)."""
    closed = capture_files.where(F.col("closed_at").isNotNull())
    if closed_before is not None:
        closed = closed.where(F.to_date("closed_at") < F.lit(closed_before))
    return closed.select("file_name")


def incremental_ingest_run(
    spark: SparkSession,
    root: str,
    all_lines: DataFrame,
    capture_files: DataFrame,
    closed_before: dt.date | None = None,
) -> None:
    """Ingest the lines of files closed since the last run and append their tweets.

    The ids of the files ingested are committed together with their tweets,
    so a file is either wholly in the table and the ledger, or in neither.
    """
    done = read_part(spark, root, "ingested_files", _LEDGER_FILES)
    new_files = ready_files(capture_files, closed_before).join(done, "file_name", "left_anti")
    new_lines = all_lines.join(new_files, "file_name", "left_semi")
    ingested = ingest_tweets(new_lines, on_error="drop", keep=("line_id", "file_name"))
    commit(
        spark,
        root,
        append={
            "tweets": ingested.select(*INCREMENTAL_COLUMNS),
            "ingested_files": new_files,
        },
    )


def incremental_ingest_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets of closed capture files, ingested run by run as files close."""
    root = run_folder(spark, "incremental_ingest")
    files = read_table(spark, tables_dir, "capture_files")
    all_lines = lines(spark, tables_dir)
    # First a run that sees the files closed before the last closing day,
    # then one that sees every file closed so far, then one with nothing new.
    last = last_day(files.where(F.col("closed_at").isNotNull()), "closed_at")
    for closed_before in (last, None, None):
        incremental_ingest_run(spark, root, all_lines, files, closed_before)
    return read_incremental_tweets(spark, root)

