"""Reply-ordered conversations from messages that quote each other.

Mail and forum replies repeat what they answer behind ``>`` marks, one more mark
per level. Hashes of the quoted levels, and of their paragraphs and lines where a
message is quoted in part, find the originals; the quotes themselves are then left
out of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cadenza.functions.ordering import ordered_offsets
from cadenza.session import ensure_checkpoint_dir

#: Quote marks at the start of a line, with blanks between them.
MARKS = r"^ *(?:> ?)*+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), " ", ""))


def _passage(lines: Column, level: Column | int) -> Column:
    """All lines of one quote level, without their marks."""
    own = F.filter(lines, lambda x: x["level"] == level)
    return F.array_join(F.transform(own, lambda x: x["text"]), "\n")


def _plain(text: Column) -> Column:
    """Case and white space do not count when texts are compared."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _parsed(text: Column | str) -> Column:
    """The lines of a text with their quote levels."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: F.struct(
        _level(x).alias("level"), F.when(x.rlike(r"^ *>"), F.regexp_replace(x, MARKS, "")).otherwise(x).alias("text")))


def _present(lines: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(lines, lambda x: x["level"])))


def _hashes(lines: Column) -> Column:
    """(level, hash) of every level that has text, outermost first."""
    texts = F.transform(_present(lines), lambda k: F.struct(k.alias("level"), _plain(_passage(lines, k)).alias("text")))
    return F.transform(F.filter(texts, lambda t: t["text"] != ""), lambda t: F.struct(t["level"].alias("level"), F.md5(t["text"]).alias("hash")))


def _chains(hashes: str, start: Column) -> Column:
    """(depth, key) of the levels from ``start`` down to each deeper one; the longest also says that no more follow."""
    rest = F.transform(F.slice(hashes, start, F.size(hashes)), lambda h: h["hash"])
    ended = F.concat(rest, F.array(F.lit("end")))
    return F.transform(ended, lambda _, i: F.struct((i + 1).alias("depth"), F.md5(F.array_join(F.slice(ended, F.lit(1), i + 1), "")).alias("key")))


def _units(messages: DataFrame, quoted: bool) -> DataFrame:
    """Paragraphs and lines of the quotes, or of the messages' own text: message_id, level, part, whole, key, size.

    Lines of other levels part paragraphs as blank lines do.
    """
    levels = F.filter(_present(F.col("_lines")), lambda k: k > 0) if quoted else F.array(F.lit(0))
    apart = F.array_join(F.transform("_lines", lambda x: F.when(x["level"] == F.col("level"), x["text"]).otherwise("")), "\n")
    unit = lambda text, whole: F.struct(F.lit(whole).alias("whole"), _plain(text).alias("text"))
    return (messages.where("message_id IS NOT NULL").select("message_id", _parsed("text").alias("_lines"))
            .select("message_id", "_lines", F.explode(levels).alias("level"))
            .select("message_id", "level", F.posexplode(F.split(apart, r"\n\s*\n")).alias("part", "text"))
            .select("message_id", "level", "part", F.explode(F.concat(
                F.array(unit(F.col("text"), True)), F.transform(F.split("text", "\n"), lambda x: unit(x, False)))).alias("unit"))
            .where("unit.text != ''")
            .select("message_id", "level", "part", "unit.whole", F.md5("unit.text").alias("key"), F.length("unit.text").alias("size")).distinct())


def _alike(own: DataFrame, holders: DataFrame) -> DataFrame:
    """The messages that may cover most of a quote whose rarest passage in them is ``key``: key, parent_id.

    What such a message covers depends on the more frequent passages it holds besides. Of
    those that hold the same ones, only the earliest can be the parent.
    """
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("holders")).alias("order"), "key")))
    keys = own.join(holders.select("key", "holders"), "key").groupBy("parent_id").agg(ranked.alias("keys"))
    chain = F.aggregate("keys", F.array().cast("array<string>"), lambda done, k: F.concat(
        done, F.array(F.md5(F.concat(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit("")), k["key"])))))
    return (keys.select("parent_id", F.explode(F.arrays_zip(F.col("keys.key").alias("key"), chain.alias("held"))).alias("k"))
            .groupBy("k.key", "k.held").agg(F.min("parent_id").alias("parent_id")).select("key", "parent_id"))


def _covered(whole: Column, size: Column, over: WindowSpec | None = None) -> Column:
    """Characters of one part of a quote that its given paragraphs or its given lines make up."""
    sums = [F.sum(F.when(whole == kind, size).otherwise(0)) for kind in (True, False)]
    return F.greatest(*[x.over(over) if over else x for x in sums])


def _quoted_in_part(replies: DataFrame, messages: DataFrame) -> DataFrame:
    """Earlier messages that hold paragraphs or lines of a quote, with the characters they cover: message_id, level, weight, parent_id.

    Those that cover most are among them. The earliest holders of each passage show how much
    can be covered. Whoever covers as much must hold one of the rarer passages, since all
    the frequent ones together are shorter.
    """
    quotes = _units(replies, True).checkpoint()
    own = (_units(messages, False).join(quotes.select("key").distinct(), "key", "left_semi")
           .select(F.col("message_id").alias("parent_id"), "key").distinct().checkpoint())
    holders = own.groupBy("key").agg(F.count("*").alias("holders"), F.min("parent_id").alias("parent_id")).checkpoint()

    def weighed(rivals: DataFrame) -> DataFrame:
        return (rivals.where("parent_id < message_id").select("message_id", "level", "parent_id").distinct()
                .join(quotes, ["message_id", "level"]).join(own, ["parent_id", "key"])
                .groupBy("message_id", "level", "parent_id", "part").agg(_covered(F.col("whole"), F.col("size")).alias("size"))
                .groupBy("message_id", "level", "parent_id").agg(F.sum("size").alias("weight"))
                .select("message_id", "level", "weight", "parent_id"))

    first = weighed(quotes.join(holders, "key")).checkpoint()
    # What a message covers at most if it holds this passage and only more frequent ones besides.
    order, quote = [F.col("holders").desc(), F.col("key")], Window.partitionBy("message_id", "level")
    part = Window.partitionBy("message_id", "level", "part").orderBy(*order)
    reach = (quotes.join(holders.select("key", "holders"), "key").withColumn("_all", _covered(F.col("whole"), F.col("size"), part))
             .withColumn("_more", F.col("_all") - F.lag("_all", 1, 0).over(part))
             .withColumn("reach", F.sum("_more").over(quote.orderBy(*order))).withColumn("place", F.dense_rank().over(quote.orderBy(*order))))
    known = first.groupBy("message_id", "level").agg(F.max("weight").alias("_known"))
    # A message with nothing but the most frequent passage comes after that one's earliest holder.
    rarer = reach.join(known, ["message_id", "level"]).where("reach >= _known AND place > 1").select("message_id", "level", "key").distinct()
    return first.union(weighed(rarer.join(_alike(own, holders), "key")))


def _parents(parsed: DataFrame, messages: DataFrame) -> DataFrame:
    """message_id and parent_id of the replies whose original, or one further up, is there."""
    known = parsed.where("message_id IS NOT NULL")
    originals = (known.where("get(_hashes, 0).level = 0").select("message_id", F.explode(_chains("_hashes", F.lit(1))).alias("c"))
                 .groupBy("c.key").agg(F.min("message_id").alias("parent_id")))
    quotes = known.where("levels > 0").select("message_id", "_hashes", F.posexplode("_hashes").alias("at", "h")).where("h.level > 0")
    whole = (quotes.select("message_id", F.col("h.level").alias("level"), F.explode(_chains("_hashes", F.col("at") + 1)).alias("c"))
             .select("message_id", "level", F.col("c.depth").cast("long").alias("weight"), "c.key").distinct()
             .join(originals, "key").where("parent_id < message_id"))
    best = lambda rows, part: rows.groupBy("message_id").agg(
        F.min(F.struct("level", F.lit(part).alias("part"), (-F.col("weight")).alias("less"), "parent_id")).alias("best"))
    linked = best(whole, 0).checkpoint()
    outer = quotes.groupBy("message_id").agg(F.min("h.level").alias("level"))
    open_ids = outer.join(linked, "message_id", "left").where("best IS NULL OR best.level > level").select("message_id")
    in_part = best(_quoted_in_part(messages.join(open_ids, "message_id", "left_semi"), messages), 1)
    return linked.union(in_part).groupBy("message_id").agg(F.min("best").alias("best")).select("message_id", "best.parent_id")


def _roots(parents: DataFrame) -> DataFrame:
    """First message above each reply: message_id, thread_id.

    Every pass doubles the distance that a reply looks up, and only replies that
    have not reached the top take part in it.
    """
    inner = parents.select(F.col("message_id").alias("_up"), F.lit(True).alias("_inner"))
    above = (parents.select("message_id", F.col("parent_id").alias("_up")).join(inner, "_up", "left")
             .select("message_id", "_up", F.coalesce("_inner", F.lit(False)).alias("_more")).checkpoint())
    while not above.where("_more").isEmpty():
        further = above.select(F.col("message_id").alias("_up"), F.col("_up").alias("_next"), F.col("_more").alias("_beyond"))
        above = (above.where("_more").join(further, "_up").select("message_id", F.col("_next").alias("_up"), F.col("_beyond").alias("_more"))
                 .union(above.where("NOT _more")).checkpoint())
    return above.select("message_id", F.col("_up").alias("thread_id"))


def reply_chains(messages: DataFrame) -> DataFrame:
    """The messages with parent_id, thread_id, position (from 1) and levels; text loses its quotes.

    ``messages`` has message_id (whole numbers that grow with time) and text; other
    columns pass unchanged. levels counts the nested levels quoted. The parent is
    the earlier message whose text is the outermost quote and whose own quotes agree
    with the most levels below it; else the one that covers most of that quote by
    paragraphs and lines; else the same for the next deeper quote. Of equal ones the earliest counts. It is
    null for a message without quotes or whose original is not there. A thread is
    named by its smallest message_id and ordered by message_id. A null text is
    empty. Rows that repeat a message_id share parent and thread; a row without one
    is left out of all threads. Input columns named like the results are replaced.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    messages = messages.drop("parent_id", "thread_id", "position", "levels")
    others = [f"`{c}`" for c in messages.columns if c != "text"]
    parsed = messages.select(*others, _parsed("text").alias("_lines")).select(
        *others, F.array_max(F.transform("_lines", lambda x: x["level"])).alias("levels"),
        F.rtrim(_passage(F.col("_lines"), 0)).alias("text"), _hashes(F.col("_lines")).alias("_hashes")).checkpoint()
    parents = _parents(parsed, messages).checkpoint()
    threads = _roots(parents)
    placed = (parsed.drop("_hashes").join(parents, "message_id", "left").join(threads, "message_id", "left")
              .withColumn("thread_id", F.coalesce("thread_id", "message_id")).withColumn("_one", F.lit(1)))
    placed = ordered_offsets(placed, ["thread_id", "message_id"], "_one", "_at",
                             int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    first = placed.groupBy("thread_id").agg(F.min("_at").alias("_first")).checkpoint()
    return placed.join(first, "thread_id", "left").select(
        *others, "parent_id", "thread_id", F.when(F.col("thread_id").isNotNull(), F.col("_at") - F.col("_first") + 1).alias("position"),
        "levels", "text")
