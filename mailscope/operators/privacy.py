"""Privacy rules over the stored index: pseudonyms, retention and subject requests."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.text import address_of, strip_space
from mailscope.operators.decode import decode_values
from mailscope.session import cut_lineage, shared_root
from mailscope.sources import store


def pseudonym(col, secret: str) -> Column:
    """Lower-case hex SHA-256 of ``secret:address``; null stays null.

    Values naming one address in any case, padding or display name share it.
    """
    addr = address_of(col)
    return F.when(addr.isNotNull(), F.sha2(F.concat(F.lit(secret), F.lit(":"), addr), 256))


def tagged_fields(field_tags: DataFrame, dataset: str, tag: str = "pii") -> list[str]:
    """Field paths of ``dataset`` tagged ``tag`` in the field catalog.

    The catalog describes a schema, so it is small; its rows decide which
    columns the plan rewrites and are read on the driver.
    """
    rows = (field_tags.where((F.col("dataset") == dataset) & F.array_contains("tags", tag))
            .select("field_path").distinct().collect())
    return sorted(r["field_path"] for r in rows)


def masked(col) -> Column:
    """The address with letters and digits masked, keeping its shape and domain punctuation."""
    return F.mask(address_of(col), F.lit("X"), F.lit("x"), F.lit("n"), F.lit(None).cast("string"))


def pseudonymize(df: DataFrame, fields: list[str], secret: str | None = None, method: str = "hash") -> DataFrame:
    """Replace the listed personal fields: keyed pseudonyms (``hash``) or masks (``mask``)."""
    present = [f for f in fields if f in df.columns]
    if method == "mask":
        return df.withColumns({f: masked(f) for f in present})
    if secret is None:
        raise ValueError("keyed pseudonyms need a secret")
    return df.withColumns({f: pseudonym(f, secret) for f in present})


# Columns derived from message content, cleared together with subject and body
# when a stored table carries them.
DERIVED_CONTENT = ["url_list", "subject_tokens", "subject_clean", "body_tokens", "body_clean"]


def retention_limits(as_of: str, content_days: int = 30, anonymize_months: int = 6) -> tuple[str, str]:
    """The two cut-off instants, computed in UTC whatever the session time zone.

    Calendar months keep the day of month, clamped to the month's last day.
    """
    t = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    t = (t.astimezone(dt.timezone.utc) if t.tzinfo else t.replace(tzinfo=dt.timezone.utc))
    content = t - dt.timedelta(days=content_days)
    months = t.year * 12 + (t.month - 1) - anonymize_months
    year, month = divmod(months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    anon = t.replace(year=year, month=month + 1, day=min(t.day, last_day))
    return content.isoformat(), anon.isoformat()


def retention(df: DataFrame, as_of: str, content_days: int = 30, anonymize_months: int = 6) -> DataFrame:
    """Clear content after ``content_days`` and addresses after ``anonymize_months``.

    The age reference is ``date``, or ``indexed_at`` when ``date`` is null.
    Token and URL-list columns, when present, are cleared with the content.
    Applying the rule twice gives the same result as applying it once.
    """
    ref = F.coalesce(F.col("date"), F.col("indexed_at"))
    content_limit, anon_limit = (F.lit(t).cast("timestamp") for t in
                                 retention_limits(as_of, content_days, anonymize_months))
    cleared = F.coalesce(ref < content_limit, F.lit(False))
    anonymized = F.coalesce(ref < anon_limit, F.lit(False))
    return df.withColumns({
        "content_cleared": cleared,
        "anonymized": anonymized,
    }).withColumns({
        "subject": F.when(F.col("content_cleared"), F.lit(None).cast("string")).otherwise(F.col("subject")),
        "body": F.when(F.col("content_cleared"), F.lit(None).cast("string")).otherwise(F.col("body")),
        "sender": F.when(F.col("anonymized"), F.lit(None).cast("string")).otherwise(F.col("sender")),
        "receiver": F.when(F.col("anonymized"), F.lit(None).cast("string")).otherwise(F.col("receiver")),
        **{c: F.when(F.col("content_cleared"), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
           for c in DERIVED_CONTENT if c in df.columns},
    })


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``kind`` and ``address`` trimmed and lower-cased."""
    return requests.withColumns({
        "kind": F.lower(strip_space("kind")),
        "address": F.lower(strip_space("address")),
    })


def access_export(index: DataFrame, requests: DataFrame) -> DataFrame:
    """For each access request, every stored email naming its address, with the role.

    The roles of an address are put together before requests are joined: many requests
    may name one address, and their rows then need no shuffle.
    """
    access = (normalized_requests(requests)
              .where((F.col("kind") == "access") & F.col("address").isNotNull())
              .select("request_id", F.col("address").alias("addr")).distinct())
    roles = index.select(
        "doc_id", "message_id", "date", "subject", "prediction",
        F.explode(F.array(
            F.struct(address_of("sender").alias("addr"), F.lit("sender").alias("role")),
            F.struct(address_of("receiver").alias("addr"), F.lit("receiver").alias("role")))).alias("r"))
    roles = roles.select("doc_id", "message_id", "date", "subject", "prediction", "r.addr", "r.role") \
        .where(F.col("addr").isNotNull())
    named = roles.groupBy("addr", "doc_id").agg(
        F.collect_set("role").alias("roles"), F.first("message_id").alias("message_id"), F.first("date").alias("date"),
        F.first("subject").alias("subject"), F.first("prediction").alias("prediction"))
    return (named.join(access, "addr")
            .select("request_id", "doc_id",
                    F.when(F.size("roles") > 1, "both").otherwise(F.col("roles")[0]).alias("role"),
                    "message_id", "date", "subject", "prediction"))


def resolved_requests(requests: DataFrame) -> DataFrame:
    """What becomes of a field whose address meets each erasure or correction request first.

    Requests apply in (received_at, request_id) order. A ``correct`` request
    sets the field to its replacement, whose address may be met by a later
    request; an ``erase`` deletes the document. The chain from each request to
    its outcome is resolved by pointer doubling (log2 of the longest chain
    joins), never request by request.

    Returns ``request_id, o`` (its place in the order)``, address, outcome``
    ('erase' or 'correct') and ``value``, the final content of the field.
    """
    shared_root(requests.sparkSession)
    r = (normalized_requests(requests)
         .where(F.col("kind").isin("erase", "correct") & F.col("address").isNotNull())
         .select("request_id", "address", "kind", "replacement",
                 F.struct("received_at", "request_id").alias("o")))
    # The next request for an address, seen from each correction that leads to it: requests and
    # corrections share one order, so no correction is paired with all later requests.
    met = r.select("address", "o", F.lit(0).alias("asks"), F.col("request_id").alias("found"), F.lit(None).cast("long").alias("request_id"))
    asking = r.where(F.col("kind") == "correct").select(
        address_of("replacement").alias("address"), "o", F.lit(1).alias("asks"), F.lit(None).cast("long").alias("found"), "request_id")
    later = Window.partitionBy("address").orderBy("o", "asks").rowsBetween(1, Window.unboundedFollowing)
    nxt = (met.unionByName(asking).withColumn("nxt", F.first("found", ignorenulls=True).over(later))
           .where("request_id is not null").select("request_id", "nxt"))
    # state: (request, pointer to a later request or null, resolved outcome if the chain ends here)
    state = (r.join(nxt, "request_id", "left")
             .select("request_id",
                     F.when(F.col("kind") == "erase", F.lit(None).cast("long")).otherwise(F.col("nxt")).alias("ptr"),
                     "kind", "replacement"))
    state = state.select("request_id", "ptr",
                         F.when(F.col("ptr").isNull(), F.col("kind")).alias("outcome"),
                         F.when(F.col("ptr").isNull(), F.col("replacement")).alias("value"))
    rounds = max(1, int(r.count()).bit_length())
    for _ in range(rounds):
        hop = state.select(F.col("request_id").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("outcome").alias("o2"), F.col("value").alias("v2"))
        state = (state.join(hop, "ptr", "left")
                 .select("request_id",
                         F.when(F.col("ptr").isNull(), F.lit(None).cast("long")).otherwise(F.col("ptr2")).alias("ptr"),
                         F.coalesce("outcome", "o2").alias("outcome"),
                         F.when(F.col("outcome").isNotNull(), F.col("value")).otherwise(F.col("v2")).alias("value")))
        state = cut_lineage(state)
    return r.select("request_id", "o", "address").join(state, "request_id").select("request_id", "o", "address", "outcome", "value")


def request_outcomes(requests: DataFrame) -> DataFrame:
    """``address, outcome, value`` for the first request of each address (see ``resolved_requests``)."""
    first = resolved_requests(requests).groupBy("address").agg(F.min_by(F.struct("outcome", "value"), "o").alias("m"))
    return first.select("address", "m.outcome", "m.value")


def apply_subject_requests(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Surviving documents after erasures and corrections, with ``corrected``."""
    outcomes = request_outcomes(requests)
    s = outcomes.select(F.col("address").alias("_sa"), F.col("outcome").alias("_so"), F.col("value").alias("_sv"))
    rcv = outcomes.select(F.col("address").alias("_ra"), F.col("outcome").alias("_ro"), F.col("value").alias("_rv"))
    docs = (index.withColumn("_sa", address_of("sender")).withColumn("_ra", address_of("receiver"))
            .join(s, "_sa", "left").join(rcv, "_ra", "left"))
    erased = F.coalesce(F.col("_so") == "erase", F.lit(False)) | F.coalesce(F.col("_ro") == "erase", F.lit(False))
    return (docs.where(~erased)
            .select("doc_id",
                    F.when(F.col("_so") == "correct", F.col("_sv")).otherwise(F.col("sender")).alias("sender"),
                    F.when(F.col("_ro") == "correct", F.col("_rv")).otherwise(F.col("receiver")).alias("receiver"),
                    (F.coalesce(F.col("_so") == "correct", F.lit(False))
                     | F.coalesce(F.col("_ro") == "correct", F.lit(False))).alias("corrected")))


def mail_to_delete(topic_mail: DataFrame, mailbox_mail: DataFrame, requests: DataFrame, as_of: str,
                   days: int = 30) -> DataFrame:
    """Stored original emails to delete: ``store, record, reason``, one row per record.

    ``topic_mail`` is a decoded topic. A record goes with reason ``erase`` if someone it
    names has asked for erasure by ``as_of``, else with ``expired`` if it is older than ``days``.
    """
    people = F.concat(F.array("sender"), F.coalesce(F.split("receiver", ","), F.array(F.lit(None).cast("string"))))
    named = topic_mail.select(
        F.lit("mail_topic").alias("store"), F.concat_ws("-", "partition", "offset").alias("record"),
        F.col("timestamp").alias("at"), F.explode(people).alias("person"))
    named = named.unionByName(mailbox_mail.select(
        F.lit("mailbox_messages").alias("store"), F.col("id").alias("record"),
        F.col("fetched_at").alias("at"), F.explode(F.array("from", "mailbox")).alias("person")))
    now = F.lit(as_of).cast("timestamp")
    erased = (requests.where((F.lower(strip_space("kind")) == "erase") & (F.col("received_at") <= now))
              .select(address_of("address").alias("address")).where("address != ''").distinct())
    records = (named.withColumn("address", address_of("person")).join(erased.withColumn("erase", F.lit(True)), "address", "left")
               .groupBy("store", "record").agg(F.min("at").alias("at"), F.bool_or("erase").alias("erase")))
    reason = F.when(F.col("erase"), "erase").when(F.col("at") < now - F.expr(f"INTERVAL {int(days)} DAYS"), "expired")
    return records.select("store", "record", reason.alias("reason")).where("reason IS NOT NULL")


def purge_stores(topic_dir: str, mailbox_dir: str, requests: DataFrame, as_of: str, log_dir: str) -> list[str]:
    """Rewrite both stores (versioned snapshots) without the mail to delete, and log each deletion.

    The log is written first; a run that was cut short can be repeated. Returns the
    folders of older snapshots, which still hold the deleted emails until they are removed.
    """
    spark = requests.sparkSession
    topic, mailbox = store.read_current(spark, topic_dir), store.read_current(spark, mailbox_dir)
    log = cut_lineage(mail_to_delete(decode_values(topic), mailbox, requests, as_of))
    log.withColumn("as_of", F.lit(as_of).cast("timestamp")).write.mode("append").parquet(log_dir)
    for table, folder, record in ((topic, topic_dir, F.concat_ws("-", "partition", "offset")), (mailbox, mailbox_dir, F.col("id"))):
        name = "mail_topic" if table is topic else "mailbox_messages"
        gone = log.where(F.col("store") == name).select(F.col("record").alias("_record"))
        store.write_next(table.join(gone, record == F.col("_record"), "left_anti"), folder)
    return store.superseded(spark, topic_dir) + store.superseded(spark, mailbox_dir)


def apply_retention_to_store(spark, index_dir: str, as_of: str) -> str:
    """Rewrite a stored index (versioned snapshots) with the retention rules; returns the new snapshot."""
    current = store.read_current(spark, index_dir)
    kept = retention(current, as_of).drop("content_cleared", "anonymized")
    return store.write_next(kept.select(*current.columns), index_dir)


def apply_requests_to_store(spark, index_dir: str, requests: DataFrame, log_dir: str) -> str:
    """Rewrite a stored index with erasure and correction requests and log the requests applied.

    The log gets one row per applicable request (``request_id, kind, address``)
    with the time it was applied; the index gets a new snapshot.
    """
    current = store.read_current(spark, index_dir)
    outcome = apply_subject_requests(current, requests)
    rewritten = (current.join(outcome.select("doc_id", F.col("sender").alias("_s"), F.col("receiver").alias("_r")),
                              "doc_id")
                 .withColumn("sender", F.col("_s")).withColumn("receiver", F.col("_r"))
                 .select(*current.columns))
    path = store.write_next(rewritten, index_dir)
    applied = (normalized_requests(requests)
               .where(F.col("kind").isin("erase", "correct") & F.col("address").isNotNull())
               .select("request_id", "kind", "address", F.current_timestamp().alias("applied_at")))
    applied.write.mode("append").parquet(log_dir)
    return path
