"""Long strings that occur more than once anywhere in the corpus, found by sorting suffixes.

Sorting every suffix of a corpus needs all of its text in reach.  Here a cover
of the positions bounds what has to be sorted, and where:

* Every string of ``length`` bytes holds a cover position, at the same place in
  each of its copies: the short string with the least hash in it starts there.
  Suffixes are put into buckets by that short string, so that equal strings
  always meet in one bucket.  Buckets with a single member are done at once, and
  so are those whose members have the same surroundings throughout.
* What is left is sorted one bucket at a time.  The suffixes at the cover
  positions are ranked first, with the length that neighbours share.  A suffix
  that starts ``k`` bytes earlier is then compared by those ``k`` bytes and the
  rank, however long the tie; no text but the bucket's is in memory.
* Buckets of more than ``BUCKET_MEMBERS`` members would hold up a single task.
  They are not sorted: each of their strings of ``length`` bytes is hashed to 64
  bits, and equal hashes are grouped over all tasks, at a row for each string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.bytehash import SubstringHashes, joined, mix
from roadwatch.llm.storage import stored
from roadwatch.llm.texts import text_runs

LENGTH = 200
# Text hashed at once; every byte takes about a hundred more for its hashes.
RUN_BYTES = 1_000_000
# Members of one bucket that are sorted in one task; larger buckets are spread.
BUCKET_MEMBERS = 2_000
# Members of all buckets that one call sorts together.
CALL_MEMBERS = 5_000


def cover(texts: list[str | None], length: int) -> dict[str, np.ndarray]:
    """The cover positions of each text, with the strings of ``length`` bytes that each stands for.

    These start at ``start`` and the ``windows - 1`` bytes after it; the cover
    position is ``lead`` bytes after ``start``.  ``anchor`` is the hash of the
    short string there and ``context`` that of all bytes of those strings.
    """
    gram = length // 5
    span = length - gram + 1
    buffer, offsets = joined(texts)
    hashes = SubstringHashes(buffer)
    grams = hashes.of_length(gram)
    count = max(0, len(buffer) - length + 1)
    # The least hash from each offset on, and of equal ones the last: offsets count downwards below the hash.
    low = np.uint64(2**32 - 1)
    least = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
    reach = 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[span - reach:span - reach + count])
    place = (low - (least & low)).astype(np.int64)
    sizes = np.diff(offsets)
    begin, windows = offsets[:-1], np.maximum(sizes - length + 1, 0)
    edge = np.zeros(len(buffer) + 2, np.int8)
    full = windows > 0
    edge[begin[full]] += 1
    edge[(begin + windows)[full]] -= 1
    starts = np.flatnonzero(np.cumsum(edge[:count], dtype=np.int64))
    place = place[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(fresh)
    windows = np.diff(np.append(first, len(starts)))
    start, place = starts[first], place[first]
    lead = place - start
    text = np.searchsorted(offsets, start, side="right") - 1
    context = mix(hashes.between(start, start + windows + length - 1) + lead.astype(np.uint64))
    return {"text": text, "start": start - offsets[text], "windows": windows, "lead": lead,
            "anchor": grams[place].view(np.int64), "context": context.view(np.int64)}


def _cover_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches, "text", RUN_BYTES):
            found = cover(batch.column("text").to_pylist(), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(found["text"])), pa.array(found["anchor"]), pa.array(found["context"]),
                 *[pa.array(found[c].astype(np.int32)) for c in ("start", "windows", "lead")]],
                ["key", "anchor", "context", "start", "windows", "lead"])
    return rows


def _ranks(rows: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long rows of bytes within their buckets, and the bytes each shares with the one before."""
    order = np.lexsort((np.unique(rows.view(f"S{rows.shape[1]}").ravel(), return_inverse=True)[1], bucket))
    apart = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(apart.any(axis=1), apart.argmax(axis=1), rows.shape[1])
    return order, np.append(-1, np.where(bucket[order[1:]] == bucket[order[:-1]], shared, -1))


def repeated_windows(bucket: np.ndarray, lead: np.ndarray, windows: np.ndarray, texts: list[bytes],
                     length: int, copied: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes occur in more than one text of their bucket, and which of them for the first time.

    A text that is ``copied`` stands for several equal ones, of which it is the first.

    ``texts[i]`` has its cover position at ``lead[i]``.  Returns two tables
    of booleans by text and by the bytes from a string's start to the cover position.
    """
    count, most = len(texts), length - length // 5 + 1
    right, left = np.zeros((count, length), np.uint8), np.zeros((count, most), np.uint8)
    for i, (text, at) in enumerate(zip(texts, lead, strict=True)):
        # No byte of UTF-8 is 255, so that adding one keeps 0 for what isn't there.
        codes = np.frombuffer(text, np.uint8) + np.uint8(1)
        right[i, : len(codes) - at] = codes[at:at + length]
        left[i, :at] = codes[:at][::-1]
    after, shared_after = _ranks(right, bucket)
    before, shared_before = _ranks(left, bucket)
    out, firsts = np.zeros((count, most), bool), np.zeros((count, most), bool)
    kind_after, kind_before = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for back in range(most):
        some = np.flatnonzero((back <= lead) & (back > lead - windows))
        kind_after[after] = np.cumsum(shared_after < length - back)
        kind_before[before] = np.cumsum(shared_before < back)
        _, first, kind, copies = np.unique(
            kind_after[some] * (count + 1) + kind_before[some], return_index=True, return_inverse=True, return_counts=True)
        out[some, back] = copies[kind] > 1
        firsts[some, back] = (first[kind] == np.arange(len(some))) & (copied[some] | (copies[kind] > 1))
    return out, firsts


def _as_spans(rows: pd.DataFrame, found: np.ndarray) -> pd.DataFrame:
    """Runs of neighbouring strings out of a table as of ``repeated_windows``."""
    one, back = np.nonzero(found)
    start = (rows["start"] + rows["lead"]).to_numpy()[one] - back
    order = np.lexsort((start, one))
    one, start = one[order], start[order]
    fresh = np.ones(len(one), bool)
    fresh[1:] = (one[1:] != one[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(fresh)
    return pd.DataFrame({"key": rows["key"].to_numpy()[one[first]], "start": start[first],
                         "windows": np.diff(np.append(first, len(one)))})


def _sort_buckets(length: int, keep_one: bool):
    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "start"])
        bucket, copied = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1], (rows["copies"] > 1).to_numpy()
        found, firsts = repeated_windows(
            bucket, rows["lead"].to_numpy(), rows["windows"].to_numpy(), rows["bytes"].tolist(), length, copied)
        if not keep_one:
            return _as_spans(rows, found & ~copied[:, None]).assign(kept=False)
        return pd.concat([_as_spans(rows, found & ~firsts).assign(kept=False), _as_spans(rows, firsts).assign(kept=True)])
    return sort


def _each_window(length: int):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                hashes = SubstringHashes(np.frombuffer(row.bytes, np.uint8)).of_length(length)
                yield pd.DataFrame({"key": row.key, "start": np.arange(len(hashes)) + row.start,
                                    "copies": row.copies, "string": hashes.view(np.int64)})
    return each


def _key(text: Column) -> Column:
    """Names a text: equal texts have the same repeated strings."""
    return F.xxhash64(text, F.octet_length(text))


def repeated_spans(docs: DataFrame, text_column: str = "text", length: int = LENGTH, keep_one: bool = False) -> DataFrame:
    """``key, spans``: for each text, the starts of the strings of ``length`` bytes that occur elsewhere.

    With ``keep_one``, a span is ``kept`` if it is their occurrence with the least key and start.

    A span ``start, windows`` stands for that many strings, from ``start`` on.
    Texts without one have no row.
    """
    text = F.col(text_column)
    texts = docs.where(F.octet_length(text) >= length).select(_key(text).alias("key"), text.alias("text"))
    places = texts.mapInArrow(
        _cover_rows(length), "key long, anchor long, context long, start int, windows int, lead int")
    at = F.struct("key", "start")
    # Finding the first place makes Spark sort, so it is left out where it isn't needed.
    first = F.min(at) if keep_one else F.max(F.lit(0))
    anchors = stored(places.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("context").alias("low"), F.max("context").alias("high"), first.alias("one")).where(
        "n > 1").select("anchor", (F.col("low") < F.col("high")).alias("mixed"), "one"), "repeated_anchors")
    again = stored(places.join(anchors, "anchor"), "repeated_places")
    kept = (at == F.col("one") if keep_one else F.lit(False)).alias("kept")
    whole = again.where("not mixed").select("key", "start", "windows", kept)
    # Places with the same surroundings are one member of their bucket.
    place = F.struct("key", "start", "windows", "lead")
    mixed = again.where("mixed").drop("one")
    members = stored(mixed.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("p")).select(
        "anchor", "context", "copies", "p.*"), "bucket_members")
    copied = mixed.join(members.where("copies > 1").select("anchor", "context", at.alias("one")), ["anchor", "context"]).select(
        "key", "start", "windows", kept)
    if keep_one:
        # The first of the copies is judged with its bucket.
        copied = copied.where("not kept")
    sizes = members.groupBy("anchor").agg((F.count(F.lit(1)) > BUCKET_MEMBERS).alias("large"))
    one_of_each = F.struct(F.col("text")).alias("t")
    distinct = texts.groupBy("key").agg(F.min(one_of_each).alias("t")).select("key", "t.text")
    wanted = members.join(stored(sizes, "bucket_sizes"), "anchor").select(
        "anchor", "copies", "key", "start", "windows", "lead", "large")
    # The bytes around each place; Spark cuts them, so that no worker holds whole texts once for each place.
    around = F.col("text").cast("binary").substr(F.col("start") + 1, F.col("windows") + length - 1)
    pieces = stored(wanted.join(distinct, "key").select(
        "anchor", "copies", "key", "start", "windows", "lead", "large", around.alias("bytes")), "bucket_bytes")
    calls = max(1, members.count() // CALL_MEMBERS)
    sorted_ = pieces.where("not large").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(calls))).applyInPandas(
        _sort_buckets(length, keep_one), "key long, start int, windows int, kept boolean")
    strings = pieces.where("large").mapInPandas(_each_window(length), "key long, start int, copies long, string long")
    several = (F.count(F.lit(1)) > 1) | (F.lit(keep_one) & (F.max("copies") > 1))
    twice = strings.groupBy("string").agg(several.alias("several"), first.alias("one")).where("several").select("string", "one")
    spread = strings.where(F.lit(keep_one) | (F.col("copies") == 1)).join(twice, "string").select(
        "key", "start", F.lit(1).alias("windows"), kept)
    spans = whole.unionByName(copied).unionByName(sorted_).unionByName(spread)
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "windows", "kept")).alias("spans"))


def _gone(size: int, spans: list[dict], length: int) -> np.ndarray:
    """Which bytes the strings of the spans cover, but for those that the kept ones cover."""
    covered = []
    for kept in (False, True):
        edge = np.zeros(size + 1, np.int32)
        some = [(s["start"], s["start"] + s["windows"] + length - 1) for s in spans if s["kept"] == kept]
        if some:
            starts, stops = np.array(some).T
            np.add.at(edge, starts, 1)
            np.add.at(edge, stops, -1)
        covered.append(np.cumsum(edge[:-1]) > 0)
    return covered[0] & ~covered[1]


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                left = data = (text or "").encode("utf-8", "surrogatepass")
                runs = 0
                if spans:
                    gone = _gone(len(data), spans, length)
                    runs = int(np.count_nonzero(gone[1:] > gone[:-1])) + int(gone[0])
                    left = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    return remove


def remove_repeats(docs: DataFrame, text_column: str = "text", length: int = LENGTH, keep_one: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    With ``keep_one``, one occurrence of each such string stays whole, in the
    text that comes first by a hash.

    Texts are taken as UTF-8 (null: empty); strings don't cross documents, may
    overlap, and are judged on the input.  Rows with the same text are copies
    of each other: if long enough, all of it goes from each.

    Returns ``row`` (the input row), ``n_bytes, n_removed, n_spans`` (runs of
    removed bytes), ``kept_sha256`` (of the remaining bytes) and ``kept_text``
    (the remaining text, without characters that were cut in two).
    """
    text = docs[text_column]
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text.alias("text"), _key(text).alias("_key"))
    spans = stored(repeated_spans(docs, text_column, length, keep_one), "repeated_spans")
    kind = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).schema["row"].dataType.simpleString()
    return rows.join(spans, rows["_key"] == spans["key"], "left").select("row", "text", "spans").mapInArrow(
        _remove(length), f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
