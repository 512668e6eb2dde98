"""Text search over the stored index that reads only files which can hold the searched text.

Beside the documents of a stored index lies a table of character sequences: for every
sequence of one to three characters, the files whose subjects or bodies contain it. A
file is read only if it has the sequences of a searched text; its texts are then
checked, so results equal those of a full scan.

Files never change once they are written: storing, replacing or erasing emails writes
new ones. Sequences are kept for each version of documents, and those of a version that
the index no longer names are not read. ``refresh`` adds the versions that are new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.session import cut_lineage
from mailscope.sources import store
from mailscope.streaming.jobs import NO_DAY, stored_rows

# How many sequences of a text, rarest first, are looked up. More skip more files but cost more rows.
LOOKED_UP = 4


def threes(*texts: Column) -> Column:
    """What the texts hold from each of their places on: three characters, or fewer at an end. Each comes once; null gives none."""
    return F.array_distinct(F.concat(*[
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("(?s)(?=(.{1,3}))."), 1) for text in texts]))


def starts(three: Column) -> Column:
    """The first character, the first two and all three."""
    return F.array(F.left(three, F.lit(1)), F.left(three, F.lit(2)), three)


def sequences(text: Column) -> Column:
    """Distinct sequences of one to three characters of a text; null gives none."""
    return F.array_distinct(F.flatten(F.transform(threes(text), starts)))


def _current_versions(spark: SparkSession, table: str) -> list[str]:
    """Versions of documents that the index names; at most one for each calendar day."""
    if not store.versions(spark, f"{table}/manifest"):
        return []
    return sorted(r["version"] for r in store.read_current(spark, f"{table}/manifest").select("version").distinct().collect())


def refresh(spark: SparkSession, table: str) -> list[str]:
    """Add the sequences of document versions that lack them; returns these versions."""
    added = [v for v in _current_versions(spark, table) if not store.versions(spark, f"{table}/sequences/{v}")]
    for version in added:
        documents = spark.read.parquet(f"{table}/documents/version={version}")
        day = F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY))
        # a text repeats most of its threes, so their starts are only taken once for each email
        found = documents.select(
            F.concat(F.lit(f"version={version}/day="), day, F.lit("/"), F.col("_metadata.file_name")).alias("file"),
            F.explode(threes(F.lower("subject"), F.lower("body"))).alias("three")).select(
            "file", F.explode(starts(F.col("three"))).alias("sequence"))
        # sorted, so that a lookup reads only the parts of the table that hold its sequences
        store.write_next(found.distinct().sortWithinPartitions("sequence"), f"{table}/sequences/{version}")
    return added


def files_with(spark: SparkSession, table: str, texts: DataFrame) -> DataFrame:
    """Files that may contain each text of ``texts.text`` (distinct, lower-cased, not empty): ``text, file``.

    No file that contains a text is missing.
    """
    refresh(spark, table)
    versions = _current_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], "text string, file string")
    paths = [store.snapshot_path(f"{table}/sequences/{v}", store.versions(spark, f"{table}/sequences/{v}")[-1]) for v in versions]
    current = store.read_current(spark, f"{table}/manifest").select(
        F.concat(F.lit("version="), "version", F.lit("/day="), F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY))).alias("folder"))
    # one row for each calendar day
    stored = spark.read.parquet(*paths).join(F.broadcast(current), F.substring_index("file", "/", 2) == F.col("folder"), "left_semi")
    wanted = texts.select("text", F.explode(sequences(F.col("text"))).alias("sequence"))
    spread = stored.join(wanted.select("sequence").distinct(), "sequence", "left_semi").groupBy("sequence").agg(F.count("*").alias("files"))
    rarest = Window.partitionBy("text").orderBy(F.coalesce("files", F.lit(0)), F.desc(F.length("sequence")), "sequence")
    chosen = (wanted.join(spread, "sequence", "left").withColumn("place", F.row_number().over(rarest))
              .where(F.col("place") <= LOOKED_UP)
              .withColumn("needed", F.count("*").over(Window.partitionBy("text"))))
    return (stored.join(chosen, "sequence").groupBy("text", "file", "needed").agg(F.count("*").alias("found"))
            .where("found = needed").select("text", "file"))


def read_files(spark: SparkSession, table: str, files: list[str]) -> DataFrame:
    """Documents of some files of a stored index, with ``file``."""
    if not files:
        return stored_rows(spark, table).where(F.lit(False)).withColumn("file", F.lit(""))
    root = f"{table}/documents"
    documents = spark.read.option("basePath", root).parquet(*[f"{root}/{file}" for file in files])
    day = F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY))
    file = F.concat(F.lit("version="), "version", F.lit("/day="), day, F.lit("/"), F.col("_metadata.file_name"))
    return documents.withColumn("file", file).withColumn("day", F.col("day").cast("date")).drop("version")


def documents_with(spark: SparkSession, table: str, terms: list[str]) -> DataFrame | None:
    """Documents of the files that may hold every term, for a search that then checks the texts.

    None if nothing was stored yet. Empty terms exclude nothing.
    """
    if not _current_versions(spark, table):
        return None
    texts = spark.createDataFrame([(t,) for t in terms], "text string").select(F.lower("text").alias("text")).where("text <> ''").distinct()
    number = texts.count()
    if number == 0:
        return stored_rows(spark, table)
    files = files_with(spark, table, texts).groupBy("file").agg(F.count("*").alias("terms")).where(F.col("terms") == number)
    # names of files only, fewer than the scan itself would list
    return read_files(spark, table, [r["file"] for r in files.select("file").collect()]).drop("file")


def mentions(text: Column, host: Column) -> Column:
    """Whether a lower-cased text names a host that is not part of a longer one."""
    literal = F.regexp_replace(host, r"([!-/:-@\[-`{-~])", r"\\$1")
    whole = F.concat(F.lit("(^|[^a-z0-9.-])"), literal, F.lit(r"($|[^a-z0-9.-]|\.($|[^a-z0-9-]))"))
    return F.coalesce(text.contains(host) & F.regexp_like(text, whole), F.lit(False))


def hunt(spark: SparkSession, table: str, hosts: DataFrame) -> DataFrame:
    """Every stored document and host of ``hosts.host`` that its subject or body mentions.

    Adds ``host, in_subject, in_body`` to the documents. The hosts to check in a file are
    held in one array, which is never longer than the list of hosts.
    """
    if not _current_versions(spark, table):
        raise FileNotFoundError(f"no stored index in {table}")
    texts = hosts.select(F.lower("host").alias("text")).where("text <> ''").distinct()
    per_file = cut_lineage(files_with(spark, table, texts).groupBy("file").agg(F.collect_list("text").alias("hosts")))
    documents = read_files(spark, table, [r["file"] for r in per_file.select("file").collect()])

    def named(texts: Column) -> Column:
        return F.filter(F.transform("hosts", lambda host: F.struct(
            host.alias("host"), mentions(texts["subject"], host).alias("in_subject"), mentions(texts["body"], host).alias("in_body"))),
            lambda m: m["in_subject"] | m["in_body"])

    # in an array of one, so that texts are lower-cased once and not for each host
    lowered = F.array(F.struct(F.lower("subject").alias("subject"), F.lower("body").alias("body")))
    found = F.flatten(F.transform(lowered, named))
    return documents.join(per_file, "file").withColumn("m", F.explode(found)).select(
        *[c for c in documents.columns if c != "file"], "m.host", "m.in_subject", "m.in_body")
