"""The stored index under privacy rules: requests and retention also hold for later batches.

An erased message leaves a row without personal data. If the message is indexed again,
that row still tells when it first came, and with it which requests concern it. New
emails of the same person, first indexed after a request, are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope import schemas
from mailscope.functions.text import address_of
from mailscope.operators import privacy as PV
from mailscope.session import cut_lineage, shared_root
from mailscope.sources import store
from mailscope.streaming import io
from mailscope.streaming import jobs as J

PERSONAL = ["sender", "receiver", "date", "subject", "body", "label", "p_phishing", "prediction"]


def known_requests(spark: SparkSession, table: str) -> DataFrame | None:
    """The requests applied to an index so far, with ``applied_at``, or None."""
    return store.read_current(spark, f"{table}/requests") if store.versions(spark, f"{table}/requests") else None


def _settle(requests: DataFrame | None, which: str) -> Callable[[DataFrame], DataFrame]:
    """Apply to the rows flagged by ``which`` the requests received since their message first came.

    The requests of one address are held in an array; a person makes few of them.
    """
    def run(rows: DataFrame) -> DataFrame:
        if requests is None:
            return rows.withColumn("fresh", F.lit(False))
        history = PV.resolved_requests(requests).groupBy(F.col("address").alias("address_")).agg(
            F.array_sort(F.collect_list(F.struct("o", "outcome", "value"))).alias("history_"))
        out = rows
        for side in ("sender", "receiver"):
            concerned = F.filter("history_", lambda x: F.col("first_indexed_at").isNull() | (x["o"]["received_at"] >= F.col("first_indexed_at")))
            out = (out.join(history, F.when(F.col(which), address_of(side)) == F.col("address_"), "left")
                   .withColumn(f"{side}_", F.get(concerned, F.lit(0))).drop("address_", "history_"))
        is_outcome = {kind: F.coalesce(F.col("sender_.outcome") == kind, F.lit(False)) | F.coalesce(F.col("receiver_.outcome") == kind, F.lit(False))
                      for kind in ("erase", "correct")}
        out = out.withColumns({"erased": F.col("erased") | is_outcome["erase"], "corrected": F.col("corrected") | is_outcome["correct"],
                               "fresh": F.lit(False),
                               **{side: F.when(F.col(f"{side}_").isNull(), F.col(side)).otherwise(F.col(f"{side}_.value"))
                                  for side in ("sender", "receiver")}})
        return out.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns])

    return run


def upsert_protected(batch: DataFrame, table: str, name: str) -> None:
    """Merge index documents like ``upsert_index``, but keep what requests erased or corrected as it is."""
    rows = J.index_documents(batch).withColumns({
        "first_indexed_at": F.col("indexed_at"), "erased": F.lit(False), "corrected": F.lit(False), "fresh": F.lit(True)})
    J.upsert(rows, table, name, J.document_key(), ["indexed_at", "doc_id"], ["first_indexed_at"],
             _settle(known_requests(batch.sparkSession, table), "fresh"))


def _rewrite_days(table: str, name: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write the days of ``touched`` rows anew with ``change`` applied; other days are not read again."""
    spark = touched.sparkSession
    days = cut_lineage(touched.select(F.col("day").alias("_day")).distinct())
    if not days.isEmpty():
        rows = J.stored_rows(spark, table).join(F.broadcast(days), F.col("day").eqNullSafe(F.col("_day")), "left_semi")
        J.switch_days(change(rows), table, name, days)


def apply_requests(table: str, requests: DataFrame) -> None:
    """Apply new erasure and correction requests to a stored index and to all its later batches.

    They have to be later than those applied before. All are logged in ``table/requests``
    first, so a run that was cut short can be repeated: a request that is already known
    is not logged twice, and applying it again changes nothing.
    """
    spark = requests.sparkSession
    shared_root(spark)
    known = known_requests(spark, table)
    new = cut_lineage(requests.withColumn("applied_at", F.current_timestamp()))
    log = new if known is None else known.unionByName(new.join(known.select("request_id"), "request_id", "left_anti"))
    store.write_next(log, f"{table}/requests")
    stored = J.stored_rows(spark, table)
    if stored is not None:
        named = PV.normalized_requests(new).select(F.col("address").alias("person"))
        people = stored.select("day", F.explode(F.array(address_of("sender"), address_of("receiver"))).alias("person"))
        touched = people.join(named, "person", "left_semi")
        _rewrite_days(table, "requests", touched, lambda rows: _settle(new, "open_")(rows.withColumn("open_", ~F.col("erased"))).drop("open_"))


def apply_retention(spark: SparkSession, table: str, as_of: str) -> None:
    """Clear content and addresses of a stored index that are past their time. Days without any are left alone."""
    stored = J.stored_rows(spark, table)
    if stored is None:
        return
    due = PV.retention(stored.select("*", F.struct("subject", "body", "sender", "receiver").alias("_old")), as_of)
    changed = ~F.col("_old").eqNullSafe(F.struct("subject", "body", "sender", "receiver"))
    _rewrite_days(table, "retention", due.where(changed), lambda rows: PV.retention(rows, as_of).select(*rows.columns))


def run_protected_index(spark: SparkSession, source: str, requests: DataFrame, as_of: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Index a stream of documents under subject requests, then apply retention; returns the remaining messages.

    Files of earlier versions still hold what was erased or cleared. They are not deleted
    here: remove the folders that the table's manifest no longer names.
    """
    table = f"{out_dir}/index"
    apply_requests(table, requests)
    stream = io.table_stream(spark, source, schemas.MAIL_INDEX, max_files_per_trigger)
    io.drain(stream.writeStream.foreachBatch(lambda batch, number: upsert_protected(batch, table, f"batch{number}"))
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    apply_retention(spark, table, as_of)
    kept = J.stored_rows(spark, table)
    if kept is None:
        kept = J.index_documents(spark.createDataFrame([], schemas.MAIL_INDEX)).withColumns({"erased": F.lit(False), "corrected": F.lit(False)})
    return PV.retention(kept.where(~F.col("erased")), as_of)
