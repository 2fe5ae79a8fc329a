"""Link replies to the messages they quote and order conversations by reply.

A quoted line starts with one ``>`` per nesting level. Neighbouring lines of one level
form a passage. Its hash, without case and line breaks, is joined to the first message of
the conversation that wrote just that passage. Only passages nobody wrote as a whole, such
as shortened ones, are looked up by their overlapping word sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrflow.operators.joins import join_dimension
from edrflow.sources.catalog import checkpoint_root

MARKERS = "^(?:[ \\t]?>)+[ \\t]?"
# Words hashed together; a shorter quoted passage is looked up as a whole.
SEQUENCE = 8


def quoted_lines(text: Column) -> Column:
    """Each line as (``level``, ``content``): how deeply it is quoted, and the line without markers."""

    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n")
    marked = F.transform(lines, lambda line: F.struct(line.alias("line"), F.regexp_extract(line, MARKERS, 0).alias("markers")))

    def parse(found: Column) -> Column:
        level = F.length(found.markers) - F.length(F.replace(found.markers, F.lit(">"), F.lit("")))
        return F.struct(level.alias("level"), F.substring(found.line, F.length(found.markers) + 1, F.length(found.line)).alias("content"))

    return F.transform(marked, parse)


def passages(messages: DataFrame, keys: list[str], text: Column) -> DataFrame:
    """``keys``, ``_level``, ``_passage`` (lower case, single spaces) and its hash ``_key`` of each run of lines of one level; blank lines end none."""
    start, after = "\x01", "\x02"
    free = F.replace(F.replace(text, F.lit(start), F.lit(" ")), F.lit(after), F.lit(" "))
    lines = messages.select(*keys, F.filter(quoted_lines(free), lambda line: line.content.rlike("\\S")).alias("_lines"))
    lines = lines.select(*keys, "_lines", F.concat(F.array(F.lit(-1)), F.col("_lines.level")).alias("_before"))

    def opened(line: Column, nth: Column) -> Column:
        opens = line.level != F.get("_before", nth)
        return F.concat(F.when(opens, F.concat(F.lit(start), line.level.cast("string"), F.lit(after))).otherwise(" "), line.content)

    runs = lines.select(*keys, F.explode(F.split(F.array_join(F.transform("_lines", opened), ""), start)).alias("_run")).where("_run <> ''")
    # Single spaces, by far the most, are left alone.
    passage = F.trim(F.regexp_replace(F.lower(F.substring_index("_run", after, -1)), " \\s+|[^\\S ]\\s*", " "))
    runs = runs.select(*keys, F.substring_index("_run", after, 1).cast("int").alias("_level"), passage.alias("_passage"))
    return runs.withColumn("_key", F.xxhash64("_passage"))


def sequence_keys(size: Column) -> Column:
    """Hashes of all sequences of ``size`` words in ``_words``, which holds at least as many."""
    return F.transform(F.sequence(F.lit(1), F.size("_words") - size + 1), lambda at: F.xxhash64(F.slice("_words", at, size)))


def first_writers(written: DataFrame) -> DataFrame:
    """The first turn of each conversation that holds each key."""
    return written.groupBy("_thread", "_key").agg(F.min("_turn").alias("_origin"))


def partial_quotes(read: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Links of the ``unmatched`` passages to the first earlier messages that wrote ``SEQUENCE`` words of them in a row."""
    read = read.withColumn("_words", F.split("_passage", " ")).withColumn("_size", F.least(F.size("_words"), F.lit(SEQUENCE)))
    quoted = read.where("_level > 0").join(unmatched, ["_thread", "_turn", "_level", "_key"], "left_semi")
    own = join_dimension(read.where("_level = 0"), unmatched.select("_thread").distinct(), "_thread", "left_semi")
    # Shorter sequences are only needed where a conversation has a quote of that length.
    short = quoted.where(F.col("_size") < SEQUENCE).select("_thread", "_size").distinct()
    own = own.where(F.col("_size") == SEQUENCE).union(own.drop("_size").join(short, "_thread").where("size(_words) >= _size").select(own.columns))
    written = first_writers(own.select("_thread", "_turn", F.explode(sequence_keys(F.col("_size"))).alias("_key")))
    quotes = quoted.select("_thread", "_turn", "_level", F.explode(sequence_keys(F.col("_size"))).alias("_key"))
    return quotes.join(written, ["_thread", "_key"]).where("_origin < _turn").select("_thread", "_turn", "_level", "_origin")


def reply_conversations(messages: DataFrame, thread_col: str, turn_col: str, text_col: str = "text") -> DataFrame:
    """The messages with ``text_col`` freed of quoted lines, plus ``reply_to``, ``root`` and ``depth``.

    ``reply_to`` is the turn of the message quoted at the least depth (the latest such one),
    ``root`` the turn at which its chain of replies starts and ``depth`` the replies between.
    Rows come ordered by conversation, root and turn, so a reply follows what it answers.
    A quoted passage links to the first earlier message of its conversation that wrote just
    this passage, else to those that first wrote any ``SEQUENCE`` words of it in a row, or all of a
    shorter one; words nobody wrote link to nothing. Null text reads as empty. Messages without a
    conversation or turn, and those quoting nothing, start a chain of their own. Repeated
    rows stay. Input columns named like the three new ones are replaced, all others kept;
    an empty table gives an empty result."""
    checkpoint_root(messages.sparkSession)
    keys = ["_thread", "_turn"]
    placed = messages.select(F.col(thread_col).alias("_thread"), F.col(turn_col).alias("_turn"), F.col(text_col).alias("_text"))
    read = passages(placed.where("_thread is not null and _turn is not null"), keys, F.col("_text"))
    hashed = read.select(*keys, "_level", "_key").checkpoint()
    quotes = hashed.where("_level > 0").join(first_writers(hashed.where("_level = 0")), ["_thread", "_key"], "left")
    quotes = quotes.withColumn("_origin", F.when(F.col("_origin") < F.col("_turn"), F.col("_origin")))
    # A deeper quote decides nothing where a message has a linked one.
    linked = F.min(F.when(F.col("_origin").isNotNull(), F.col("_level"))).over(Window.partitionBy(*keys))
    quotes = quotes.withColumn("_linked", linked).where("_level <= coalesce(_linked, _level)").checkpoint()
    unmatched = quotes.where("_origin is null").select(*keys, "_level", "_key")
    quotes = quotes.where("_origin is not null").select(*keys, "_level", "_origin")
    if not unmatched.isEmpty():
        quotes = quotes.union(partial_quotes(read, unmatched))
    parents = quotes.groupBy(*keys, "_level").agg(F.max("_origin").alias("_origin"))
    parents = parents.groupBy(*keys).agg(F.min_by("_origin", "_level").alias("reply_to")).checkpoint()

    # Every step doubles how far a message sees up its chain of replies, until it sees the start.
    ahead = parents.select(*keys, F.col("reply_to").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("_done"))
    settled: list[DataFrame] = []
    while True:
        above = reduce(DataFrame.union, settled, ahead).toDF("_thread", "root", "_root", "_depth", "_ended")
        further = ahead.join(above, ["_thread", "root"], "left").select(
            *keys,
            F.coalesce("_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("_ended", F.lit(True)).alias("_done"),
        )
        further = further.checkpoint()
        settled.append(further.where("_done"))
        ahead = further.where("not _done")
        if ahead.isEmpty():
            break
    sees = reduce(DataFrame.union, settled).drop("_done")
    links = parents.join(sees, keys)
    own = F.filter(quoted_lines(F.col(text_col)), lambda line: line.level == 0)
    text = F.when(F.col(text_col).isNotNull(), F.array_join(F.transform(own, lambda line: line.content), "\n"))
    kept = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in messages.columns if c not in ("reply_to", "root", "depth")]
    clean = messages.select(*kept)
    found = clean.join(links, (clean[thread_col] == links["_thread"]) & (clean[turn_col] == links["_turn"]), "left")
    return found.select(
        *[clean[c] for c in clean.columns],
        "reply_to",
        F.coalesce("root", clean[turn_col]).alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    ).orderBy(thread_col, "root", turn_col)
