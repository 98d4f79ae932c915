"""Delete passages that repeat across documents: runs of whole lines that occur earlier.

Each text is cut into lines and each line is hashed. A passage is a run of lines with at
least `LEAST_BYTES` bytes. The shortest passages are those that would fall short of that without
their first or without their last line; they cover any longer one line by line, so a repeat is
found if its shortest passages are.

Winnowing keeps this small. In every shortest passage the least hash of a line is its
fingerprint. Equal passages have the same one, and most neighbouring passages share theirs. So only passages whose fingerprint occurs at another place too can be repeats. These are
joined on fingerprint and hash to their first occurrence in the corpus, and later ones that touch
or overlap grow together into the runs that are deleted. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import stored

#: Bytes that a repeated run of lines has at least: some thirty words.
LEAST_BYTES = 160
#: Names the rows of a document: its id (the last one if null) and the hash of its text.
_KEY = ["_doc", "_text"]
#: Put after a line break; no text has this control character.
_MARK = "\x01"


def cut_lines(text: Column) -> Column:
    """The lines of a text; `join_lines` undoes it.

    A line ends with a line break, with a full stop or a comma and a space, and before a
    capitalised word: so a passage put into the middle of a paragraph, or one that begins in
    the middle of a sentence, soon begins a line of its own.
    """
    marked = F.replace(text, F.lit("\n"), F.lit(f"\n {_MARK}"))
    return F.split(marked, rf" (?:(?=[{_MARK}\p{{Lu}}])|(?<=[.,] ))", -1)


def join_lines(lines: Column) -> Column:
    joined = F.array_join(lines, " ")
    return F.replace(F.replace(joined, F.lit(f"\n {_MARK}"), F.lit("\n")), F.lit(_MARK), F.lit(""))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "_text": F.hash(F.coalesce("text", F.lit("")))}
    )


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(f" \t\r\n{_MARK}"))


def _hashed_lines(docs: DataFrame, least_bytes: int) -> DataFrame:
    """For each document three arrays over its lines, blank ones left out: `hashes`; `spans`, how
    many lines the shortest passage from this line on has (0 if the text ends before); and `alone`,
    a second hash of lines that are a passage of their own."""
    bare = F.filter(F.transform(cut_lines(F.coalesce("text", F.lit(""))), _bare), lambda line: line != "")
    # One long counts bytes in its upper half and lines in its lower half.
    enough = f"{least_bytes << 32}L"
    span = lambda most: f"""aggregate(slice(sizes, i + 1, {most}), 0L,
        (sum, size) -> if(sum < {enough}, sum + shiftleft(bigint(least(size + 1, {least_bytes})), 32) + 1L, sum),
        sum -> if(sum >= {enough}, int(sum & 4294967295L), null))"""
    # Few lines are nearly always enough; a line with its end has two bytes at least.
    spans = f"transform(sizes, (x, i) -> coalesce({span(8)}, {span(least_bytes // 2 + 1)}, 0))"
    return (
        _keyed(docs.select("doc_id", "text"))
        .select(*_KEY, bare.alias("lines"))
        .select(
            *_KEY,
            F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
            F.transform("lines", F.octet_length).alias("sizes"),
            F.transform("lines", lambda x: F.when(F.octet_length(x) + 1 >= least_bytes, F.xxhash64(F.lit("alone"), x))).alias("alone"),
        )
        .select(*_KEY, "hashes", F.expr(spans).alias("spans"), "alone")
    )


def _shortest_passages(lines: DataFrame) -> DataFrame:
    """(document, place, length, hash, mark, at) of each passage that is too short without its first
    or without its last line: `mark` is its fingerprint, found `at` a line of the document."""
    # From one line on these end anywhere before the shortest passage from the next line does.
    longest = "greatest(span, if(get(spans, place + 1) > 0, get(spans, place + 1), size(hashes) - place))"
    # Each row takes along the lines of its passages only, not those of the whole text.
    starts = lines.select(*_KEY, "hashes", "spans", "alone", F.posexplode("spans").alias("place", "span")).where("span > 0").selectExpr(
        *_KEY, "place", "span", f"slice(hashes, place + 1, {longest}) as near", "get(alone, place) as alone"
    )
    return starts.select(*_KEY, "place", "near", "alone", F.explode(F.expr("sequence(span, size(near))")).alias("length")).selectExpr(
        *_KEY, "place", "length", "xxhash64(slice(near, 1, length)) as hash",
        "if(length = 1, alone, array_min(slice(near, 1, length))) as mark",
        "place + if(length = 1, 1, array_position(near, array_min(slice(near, 1, length)))) as at",
    )


def repeated_runs(lines: DataFrame) -> DataFrame:
    """For each document with later repeats: `runs`, the (start, end) lines to delete, in order
    and apart from each other. Blank lines are not counted."""
    passages = _shortest_passages(lines)
    where = F.xxhash64(*_KEY, "at")
    marks = passages.groupBy("mark").agg(F.min(where).alias("low"), F.max(where).alias("high")).where("low < high").select("mark")
    # Repeated marks grow with the corpus: join them in the same way at every size.
    suspects = stored(passages.drop("at").join(stored(marks, "repeated-marks").hint("merge"), "mark", "left_semi"), "suspects")
    first = (
        suspects.groupBy("mark", "hash")
        .agg(F.min(F.struct(*_KEY, "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("mark", "hash", "first")
    )
    # Sorted by start, the passages of a document are also sorted by end.
    starts = "filter(found, (x, i) -> i = 0 or x.start > get(found, i - 1).end).start"
    ends = "filter(found, (x, i) -> i = size(found) - 1 or get(found, i + 1).start > x.end).end"
    return (
        suspects.join(first.hint("merge"), ["mark", "hash"])
        .where("struct(_doc, _text, place) > first")
        .groupBy(*_KEY)
        .agg(F.collect_set(F.expr("struct(place as start, place + length as end)")).alias("found"))
        .withColumn("found", F.array_sort("found"))
        .select(*_KEY, F.expr(f"cast(arrays_zip({starts}, {ends}) as array<struct<start: int, end: int>>)").alias("runs"))
    )


def delete_repeated_lines(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Documents without the passages that an earlier document, or the same one, has already.

    A passage is a run of whole lines with at least `least_bytes` bytes in all; white space
    around lines and blank lines don't count, and blank lines after a passage go with it.
    Earlier means a smaller doc_id, then an earlier place; a null id comes last. The first
    occurrence always stays; where lines repeat without a break, such as one line many times
    in a row, that is the first of each. Every row is kept, even if its text becomes empty;
    `n_chars`, where there is one, is set to the new length. A null text stays null. Rows that
    repeat a whole document with its id count as one and stay alike.
    """
    lines = stored(_hashed_lines(docs, least_bytes), "line-hashes")
    runs = stored(repeated_runs(lines), "repeated-runs")
    found = F.col("runs").isNotNull()
    # `_at` tells where the lines that are not blank stand among all lines.
    before = "if(k = 0, 0, coalesce(get(_at, get(runs, k - 1).end), size(_lines)))"
    after = "case when k = size(runs) then size(_lines) when get(runs, k).start = 0 then 0 else get(_at, get(runs, k).start) end"
    kept = F.expr(f"flatten(transform(sequence(0, size(runs)), k -> slice(_lines, {before} + 1, {after} - {before})))")
    cut = (
        _keyed(docs)
        .join(runs.hint("merge"), _KEY, "left")
        .withColumn("_lines", F.when(found, cut_lines(F.col("text"))))
        .withColumn("_at", F.filter(F.transform("_lines", lambda line, i: F.when(_bare(line) != "", i)), lambda i: i.isNotNull()))
        .withColumn("text", F.when(found, join_lines(kept)).otherwise(F.col("text")))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(found, length).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)
