"""Drop lines that repeat an earlier line of the corpus, exactly or but for one word.

Near repeats are found by a deletion-neighbourhood join. A line emits a code for
itself and for each variant with one word left out. Two lines that share a variant
with the same place left out differ in that word alone; if the variant of one is the
other itself, one word was added. The places so verify the distance of one edit.
Groups of equal variants are only reduced to their earliest line, so a common
pattern costs no more than its lines.

Variants are only made for lines that can have a near neighbour. One edit leaves the
first or the last half of a line as it is, so lines that share neither half with
another line are out before that. From there on only candidates and the lines that go
are joined, so the texts themselves are shuffled at most twice, and not at all while
those lists are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm.expressions import bind, spaced_words
from ledgerlens.llm.stages import stored

_LAST = 2**63 - 1


def _codes(line: Column) -> Column:
    return F.transform(spaced_words(line), lambda x: F.xxhash64(x))


def _halves(words: Column) -> Column:
    """Codes of the first and last half; a line also counts as one with a word too many.

    Halves have an even number of words, so three lines in four need only two codes.
    """
    n = F.size(words)

    def codes(k: Column) -> list[Column]:
        return [F.xxhash64(F.lit(0), k, F.slice(words, 1, k)), F.xxhash64(F.lit(1), k, F.slice(words, -k, k))]

    half = (F.floor(n / 4) * 2).cast("int")
    return F.array_distinct(F.when(n % 4 == 0, F.array(*codes(half), *codes(half - 2))).otherwise(F.array(*codes(half))))


def _variants(words: Column) -> Column:
    """The line itself (place -1), and the line without the word at each place.

    The hash of two arrays is that of both joined, so the parts around a place need no joining.
    """
    return F.transform(
        F.sequence(F.lit(-1), F.size(words) - 1),
        lambda i: F.struct(
            i.alias("place"),
            F.when(i < 0, F.xxhash64(words))
            .otherwise(F.xxhash64(F.slice(words, 1, F.greatest(i, F.lit(0))), F.slice(words, i + 2, F.size(words))))
            .alias("variant"),
        ),
    )


def drop_repeated_lines(
    documents: DataFrame, tolerant_words: int = 8, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`documents` with repeated lines taken out of the text, and their number as `lines_removed`.

    Lines are compared by their words. The earliest line by document id and place
    stays. Lines of `tolerant_words` words or more also go if an earlier line is one
    word away: changed, added or left out. All lines are judged on the input. Lines
    without a word stay, null texts stay null, and rows with a null id come last. Rows
    that repeat an id and a text are one document and keep the same lines. A column
    that is already called `lines_removed` is replaced.
    """
    spark = session.configure(documents.sparkSession)
    session.checkpoint_dir(spark)
    row = F.xxhash64(F.col(doc), F.col(text))
    order = F.struct("doc", "at")
    # The row's code is found once per text, not once per line.
    placed = bind(row, lambda r: F.transform(F.split(text, "\n"), lambda x, i: F.struct(r.alias("row"), i.alias("at"), x.alias("line"))))
    cut = documents.select(doc, F.explode(placed).alias("s")).select(doc, "s.*")

    def described(words: Column) -> Column:
        n = F.size(words)
        return F.struct(
            F.when(n > 0, F.xxhash64(words)).alias("code"), F.when(n >= tolerant_words, _halves(words)).alias("halves")
        )

    # Whole numbers are the compact case; ids of any other type are compared as they are.
    whole = documents.schema[doc].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    place = F.coalesce(F.col(doc).cast("bigint"), F.lit(_LAST)) if whole else F.struct(F.col(doc).isNull(), F.col(doc))
    lines = cut.select("row", "at", place.alias("doc"), bind(_codes(F.col("line")), described).alias("d"))
    # Filtered as it is read: a filter before that would cut and hash the words of every line a second time.
    lines = stored(lines.select("row", "at", "doc", "d.*"), "lines").filter("code IS NOT NULL")

    firsts = lines.groupBy("code").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    repeated = stored(firsts.filter("n > 1").select("code", "first"), "repeated_lines")
    halves = lines.select("code", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("code").alias("low"), F.max("code").alias("high")).filter("low < high")
    near = stored(halves.join(stored(shared.select("half"), "shared_halves"), "half").select("code").distinct(), "near_lines")
    wanted = lines.join(near, "code").groupBy("code").agg(F.min(F.struct(order.alias("first"), "row")).alias("f"))
    wanted = wanted.groupBy("f.row").agg(F.collect_set(F.struct("f.first.at", "code", "f.first")).alias("wanted"))

    texts = documents.select(row.alias("row"), F.col(text).alias("text")).join(stored(wanted, "wanted_lines"), "row")
    found = texts.select(
        F.explode(
            bind(F.split("text", "\n"), lambda x: F.transform("wanted", lambda s: F.struct(s.code.alias("code"), s["first"].alias("first"), F.get(x, s["at"]).alias("line"))))
        ).alias("s")
    )
    variants = found.select("s.code", "s.first", F.explode(bind(_codes(F.col("s.line")), _variants)).alias("v"))
    variants = stored(variants.select("code", "first", "v.*"), "line_variants")
    same_place = variants.groupBy("variant", "place").agg(F.min("first").alias("same"))
    across = same_place.groupBy("variant").agg(
        F.min(F.when(F.col("place") < 0, F.col("same"))).alias("full"), F.min(F.when(F.col("place") >= 0, F.col("same"))).alias("short")
    )
    earlier = F.least("same", F.when(F.col("place") < 0, F.col("short")).otherwise(F.col("full")))
    edited = (
        variants.join(same_place, ["variant", "place"])
        .join(across, "variant")
        .filter(earlier < F.col("first"))
        .select("code")
        .distinct()
    )
    later = lines.join(repeated, "code").filter(order > F.col("first")).select("row", "at")
    gone = later.union(lines.join(stored(edited, "edited_lines"), "code").select("row", "at"))
    gone = stored(gone.groupBy(F.col("row").alias("__row")).agg(F.collect_set("at").alias("__gone")), "gone_lines")

    def without(x: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "__gone")
        return F.array_join(F.transform(places, lambda i: F.get(x, i)), "\n")

    kept = F.when(F.col("__gone").isNull(), F.col(text)).otherwise(bind(F.split(text, "\n"), without))
    names = [c for c in documents.columns if c != "lines_removed"]
    keyed = documents.select(*names, row.alias("__row")).join(gone, "__row", "left")
    return keyed.select(
        *(kept.alias(text) if c == text else F.col(c) for c in names),
        F.coalesce(F.size("__gone"), F.lit(0)).alias("lines_removed"),
    )
