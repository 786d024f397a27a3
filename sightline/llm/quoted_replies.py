"""Turn messages that quote each other into conversations without quotes.

Mail and forum exports often lose who answered whom, but replies quote what
they answer.  Quoted text (``> ``, nested as ``> > `` or ``>> ``) is normalised,
hashed and looked up among earlier messages: as a whole and line by line, since
signatures and greetings stand in many messages.  Only built-in Spark
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import materialize

_MARKS = r"^(?:[ \t]*>)+[ \t]?"
_ID = ["scope", "message_id"]
_PASSAGE = ["scope", "passage", "weight"]
#: Spans of time by which the messages that share a passage are spread over tasks.
SPANS = 64
#: Kinds of passages; a match of a greater kind decides.
_LINE, _OWN_TEXT, _WHOLE_MESSAGE = 0, 1, 2


def quote_level(line: Column) -> Column:
    """Number of quote marks before the line's text."""
    return F.length(F.translate(F.regexp_extract(line, _MARKS, 0), " \t", ""))


def _normalised(line: Column) -> Column:
    """The line's text without marks, case, punctuation and extra space."""
    bare = F.regexp_replace(line, _MARKS, "")
    return F.trim(F.regexp_replace(F.lower(bare), r"[^\p{L}\p{N}]+", " "))


def _passages(messages: DataFrame) -> DataFrame:
    """``(scope, message_id, level, kind, passage, weight)``: what each message says (level 0) and quotes.

    A passage is a line, all lines of one level, or the message with its
    quotes.  Sums of line hashes stand for the longer ones.
    """
    lines = materialize(messages.select(*_ID, F.explode(F.split("text", "\r?\n")).alias("line")).select(
        *_ID, quote_level(F.col("line")).alias("level"), _normalised(F.col("line")).alias("said")).where("said != ''"))
    level, length = F.col("level"), F.sum(F.length("said")).alias("weight")
    total = lambda *of: F.sum(F.xxhash64(*of).cast("decimal(20,0)")).alias("hashed")

    def passages(df: DataFrame, kind: int, level: Column, content: str, weight: Column) -> DataFrame:
        return df.select(*_ID, level.alias("level"), F.lit(kind).alias("kind"),
                         F.xxhash64(F.lit(kind), content).alias("passage"), weight.cast("long").alias("weight"))

    own = lines.groupBy(*_ID, "level").agg(total("said"), length)
    whole = lines.groupBy(*_ID).agg(total("level", "said"), length)
    quoted = lines.where("level > 0").groupBy(*_ID).agg(total(level - 1, "said"), length)
    return (passages(lines, _LINE, level, "said", F.length("said")).distinct()
            .union(passages(own, _OWN_TEXT, level, "hashed", F.col("weight")))
            .union(passages(whole, _WHOLE_MESSAGE, F.lit(0), "hashed", F.col("weight")))
            .union(passages(quoted, _WHOLE_MESSAGE, F.lit(1), "hashed", F.col("weight"))))


def find_parents(messages: DataFrame) -> DataFrame:
    """``(scope, message_id, parent_id)`` for every message that quotes an earlier one of its scope.

    Each quoted passage goes to the latest earlier message that says it.  The
    parent is the one whose whole message is quoted, else the one whose whole
    own text is, else the one with most characters in lines that no other
    earlier message has, then in all lines; of equals, the latest.  Deeper
    quotes count only where lesser levels name no message.

    A passage that thousands say or quote adds one row for each of them and no
    pairs.  Its messages are searched by spans of time, and each span also
    knows the latest one before it.
    """
    edges = messages.approxQuantile("message_id", [i / SPANS for i in range(1, SPANS)], 0.001)
    span = sum(((F.col("message_id") >= F.lit(e)).cast("int") for e in sorted(set(edges))), F.lit(0))
    passages = materialize(_passages(messages).withColumn("span", span))
    said_by = F.when(F.col("level") == 0, F.col("message_id"))
    # Of one message, quotes come first, so that it never answers itself.
    before = (Window.partitionBy(*_PASSAGE, "span").orderBy("message_id", F.col("level").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    quotes = passages.select("*", F.max(said_by).over(before).alias("_near"),
                             F.count(said_by).over(before).alias("_n")).where("level > 0")
    spans_before = Window.partitionBy(*_PASSAGE).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (passages.groupBy(*_PASSAGE, "span").agg(
        F.max(said_by).alias("_last"), F.count(said_by).alias("_said"), F.max("level").alias("_level"))
        .select(*_PASSAGE, "span", "_level", F.max("_last").over(spans_before).alias("_far"),
                F.sum("_said").over(spans_before).alias("_more"))
        .where("_level > 0 and _far is not null").drop("_level"))
    alone = F.col("_n") + F.coalesce("_more", F.lit(0)) == 1
    votes = (quotes.join(earlier, [*_PASSAGE, "span"], "left").withColumn("parent_id", F.coalesce("_near", "_far"))
             .where("parent_id is not null").groupBy(*_ID, "level", "kind", "parent_id").agg(
                 F.sum(F.when(alone, F.col("weight")).otherwise(0)).alias("only"), F.sum("weight").alias("quoted")))
    best = F.struct(-F.col("level"), "kind", "only", "quoted", "parent_id")
    return votes.groupBy(*_ID).agg(F.max_by("parent_id", best).alias("parent_id"))


def _threads(messages: DataFrame) -> DataFrame:
    """``(scope, message_id, parent_id, thread_id, depth)``: follow parents to the first message.

    Every round doubles the distance that a message has looked back, so a chain
    of a million replies takes twenty.  Messages that have found their first
    one take no part in later rounds.
    """
    start = materialize(messages.select(*_ID).distinct().join(find_parents(messages), _ID, "left").select(
        *_ID, "parent_id", F.coalesce("parent_id", "message_id").alias("thread_id"),
        F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNull().alias("found")))
    settled, looking = start.where("found"), start.where("not found")
    while not looking.isEmpty():
        above = settled.union(looking).select(
            "scope", F.col("message_id").alias("thread_id"), F.col("thread_id").alias("_first"),
            F.col("depth").alias("_more"), F.col("found").alias("_found"))
        further = materialize(looking.drop("found").join(above, ["scope", "thread_id"]).select(
            *_ID, "parent_id", F.col("_first").alias("thread_id"), (F.col("depth") + F.col("_more")).alias("depth"),
            F.col("_found").alias("found")))
        settled, looking = settled.union(further.where("found")), further.where("not found")
    return settled.drop("found")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, one row per message.

    ``messages`` has ``scope`` (mailbox, list or chat within which messages
    quote each other), ``message_id`` (ascending in time), ``role`` and
    ``text``.  Returns ``scope``, ``thread_id`` (id of the conversation's first
    message), ``depth`` (replies since then), ``message_id``, ``parent_id``,
    ``role``, ``text`` without quoted lines, and ``quoted_lines``.  Order a
    conversation by ``depth`` and ``message_id``.

    A message that quotes nothing, or nothing known, starts a conversation.  A
    null or empty text stays an empty message.  Null scopes read as -1; rows
    with a null id can't be ordered and all read as the last.  Repeated rows
    count once.  Other columns are ignored.
    """
    clean = messages.select(F.coalesce(F.col("scope").cast("long"), F.lit(-1)).alias("scope"),
                            F.coalesce(F.col("message_id").cast("long"), F.lit(2 ** 63 - 1)).alias("message_id"),
                            "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    lines = F.split("text", "\r?\n")
    own = F.filter(lines, lambda x: quote_level(x) == 0)
    bodies = clean.select(*_ID, "role", F.trim(F.array_join(own, "\n")).alias("text"),
                          (F.size(lines) - F.size(own)).alias("quoted_lines"))
    return bodies.join(_threads(clean), _ID).select(
        "scope", "thread_id", "depth", "message_id", "parent_id", "role", "text", "quoted_lines")
