"""Groups of near-duplicate documents, by min-max hashing and an exact check of each link.

Two texts are linked if their sets of five-word shingles have a Jaccard similarity of at least
0.75. Texts with equal sets form one class from the start. A signature keeps both the minimum
and the maximum of each permutation of a class's shingles; classes that agree in a band of the
signature are compared on their full sets. A large bucket is never expanded into all pairs:
its members meet its pivots, and links to a pivot connect most of them. The others are compared
with every class that holds one of their rarest shingles, as each class they link to must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmerge.llm.components import connected_components
from tagmerge.llm.joins import join_facts, join_large_facts
from tagmerge.llm.sketch import KeyFilter, may_hold
from tagmerge.llm.words import Words, add_columns, map_batches, mix, sequence_hash, slices
from tagmerge.workspace import new_run_dir

SHINGLE = 5
#: Least similarity of a link, in hundredths.
SIMILARITY = 75
#: Buckets of up to so many classes are compared pair by pair.
SMALL_BUCKET = 32
#: Bands of a signature and values in each: two texts of similarity 0.75 share a band in
#: 99.99 of 100 cases. Half the values are minima and half maxima, so that one permutation
#: gives two of them.
BANDS, BAND_VALUES = 24, 4
_SEED = 0x5851F42D4C957F2D


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles of the texts, and n + 1 offsets between texts.

    ASCII letters count as lower case. A text of one to four words is one shingle.
    """
    words = Words(texts, fold_case=True)
    counts = words.counts
    sizes = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    offsets = np.append(0, np.cumsum(sizes))
    begin = np.arange(offsets[-1]) + np.repeat(words.first[:-1] - offsets[:-1], sizes)
    length = np.repeat(np.minimum(counts, SHINGLE), sizes)
    return sequence_hash(words.hashes())(begin, begin + length) ^ length.astype(np.uint64), offsets


def band_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of band keys for each text that has shingles."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    factors = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64) * np.uint64(_SEED))
    keys = np.empty((len(starts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, dtype=np.uint64)
        for i in range(BAND_VALUES // 2):
            at = band * BAND_VALUES + 2 * i
            values = ((hashes ^ factors[at]) * (factors[at + 1] | np.uint64(1))) >> np.uint64(16)
            for ufunc in (np.minimum, np.maximum):
                key = mix(key * np.uint64(_SEED) + ufunc.reduceat(values, starts))
        keys[:, band] = key
    return keys


def _sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [np.unique(hashes[i:j]) for i, j in zip(offsets[:-1], offsets[1:], strict=True)]


def _signatures(texts: pa.Array) -> list:
    """Size, two order-free hashes and the band keys of each text's shingle set."""
    hashes, offsets = shingles(texts)
    sets, some = _sets(hashes, offsets), np.diff(offsets) > 0
    keys = band_keys(hashes, offsets).view(np.int64).ravel()
    bands = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(some)) * BANDS, pa.int32()), pa.array(keys))
    sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (np.asarray, mix)]
    return [pa.array([len(s) for s in sets], pa.int64()), *sums, bands]


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents among `ids`, and of a few others."""
    wanted = KeyFilter(ids, "id")
    bits, source = wanted.shared, docs.select("doc_id", "text", wanted.cell("doc_id").alias("cell"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.filter(pa.array(may_hold(bits.value, batch.column("cell").to_numpy())))):
                sets = [s.view(np.int64) for s in _sets(*shingles(piece.column("text")))]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=schema.names)

    return map_batches(source, run, schema)


def _candidates(classes: DataFrame, folder: str) -> DataFrame:
    """Pairs of classes (a < b) to compare, from the buckets they share.

    In a small bucket every pair is compared. In a larger one each class is compared with three
    pivots: the one that shares most buckets with others, which among many noisy copies of a
    text is one close to the original, and two chosen by hash.
    """
    keyed = classes.select("id", "n", F.explode("bands").alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    join_facts(keyed, sizes, ["bucket"], "size", f"{folder}/sizes").write.parquet(f"{folder}/buckets")
    members = classes.sparkSession.read.parquet(f"{folder}/buckets")
    small = members.where(F.col("size") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("id").alias("other"), F.col("n").alias("other_n"))
    pairs = small.join(other, "bucket").where("id < other").select("id", "n", "other", "other_n")
    large = members.where(F.col("size") > SMALL_BUCKET)
    shared = large.groupBy("id").agg(F.sum("size").alias("shared"))
    ranks = {"central": F.col("shared"), "first": F.xxhash64("id", F.lit(1)), "second": F.xxhash64("id", F.lit(2))}
    chosen = [F.max(F.struct(r.alias("rank"), "id", "n")).alias(k) for k, r in ranks.items()]
    pivots = large.join(shared, "id").groupBy("bucket").agg(*chosen, F.count("*").alias("members"))
    met = join_facts(large.select("bucket", "id", "n"), pivots, ["bucket"], "members", f"{folder}/pivots")
    met = met.select("id", "n", F.explode(F.array_distinct(F.array(*[F.struct(f"{k}.id", f"{k}.n") for k in ranks]))).alias("pivot"))
    met = met.select("id", "n", F.col("pivot.id").alias("other"), F.col("pivot.n").alias("other_n")).where("id <> other")
    alike = 100 * F.least("n", "other_n") >= SIMILARITY * F.greatest("n", "other_n")
    return pairs.union(met).where(alike).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left, right = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab")
    both = join_large_facts(join_large_facts(pairs, left, pairs, "a", "b"), right, pairs, "b", "a").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    return both.where(100 * F.col("common") >= SIMILARITY * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")


def _open_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Pairs of classes in large buckets that may be linked although `groups` keeps them apart.

    Only classes outside the largest group of a bucket can have such links. With all shingles
    in one order, rarest first, two sets of n and m shingles that are similar enough share one
    of the first n / 4 + 1 of the one and m / 4 + 1 of the other (for a similarity of 0.75).
    """
    large = members.where(F.col("size") > SMALL_BUCKET).join(groups.withColumnRenamed("node", "id"), "id", "left")
    large.select("bucket", "id", "n", F.coalesce("component", "id").alias("component")).write.parquet(f"{folder}/grouped")
    large = members.sparkSession.read.parquet(f"{folder}/grouped")
    parts = large.groupBy("bucket", "component").agg(F.count("*").alias("classes"))
    main = F.max(F.struct("classes", "component")).alias("main")
    parts = parts.groupBy("bucket").agg(main, F.count("*").alias("parts"), F.sum("classes").alias("members")).where("parts > 1")
    outside = F.max(F.col("component") != F.col("main.component")).alias("outside")
    classes = join_facts(large, parts, ["bucket"], "members", f"{folder}/parts").groupBy("id", "n", "component").agg(outside)
    classes.write.parquet(f"{folder}/outside")
    classes = members.sparkSession.read.parquet(f"{folder}/outside")
    held = classes.select("id").join(sets.withColumnRenamed("doc_id", "id"), "id").select("id", F.explode("shingles").alias("shingle"))
    ranked = join_facts(held, held.groupBy("shingle").agg(F.count("*").alias("holders")), ["shingle"], "holders", f"{folder}/holders")
    ranked = ranked.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"))
    rarest = F.slice("ranked", F.lit(1), F.expr(f"int(n * {100 - SIMILARITY} div 100 + 1)"))
    placed = F.transform(rarest, lambda x, at: F.struct(x["shingle"].alias("shingle"), x["holders"].alias("holders"), at.alias("at")))
    rare = classes.join(ranked, "id").select("id", "n", "component", "outside", F.explode(F.filter(placed, lambda x: x["holders"] > 1)).alias("rare"))
    rare = rare.select("rare.shingle", "id", "component", "outside", "n", (F.col("n") - F.col("rare.at")).alias("rest"))
    other = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "rest")])
    # What two sets share begins with the first rare shingle they share, and has to be enough.
    enough = (100 + SIMILARITY) * F.least("rest", "other_rest") >= SIMILARITY * (F.col("n") + F.col("other_n"))
    pairs = rare.where("outside").join(other, "shingle").where(enough & (F.col("component") != F.col("other_component")))
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def find_groups(docs: DataFrame) -> DataFrame:
    """One row for each row of `docs` (doc_id, text): n_shingles, component_id and kept.

    `component_id` is the smallest doc_id that links lead to, the own one included, and `kept`
    marks the documents that have it themselves. A text without words has no shingles and is
    linked with nothing; neither is a row without doc_id, which is kept with a null component.
    Rows that repeat a doc_id with the same text get the same result.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    signed = add_columns(docs.select("doc_id", "text"), "n_shingles long, sum long, mixed long, bands array<long>", _signatures, keep_text=False)
    signed.write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    equal = ["n_shingles", "sum", "mixed"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*equal).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    _candidates(classes.withColumnRenamed("n_shingles", "n"), folder).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    members = spark.read.parquet(f"{folder}/buckets")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(members.where(F.col("size") > SMALL_BUCKET).select("id"))
    _shingle_sets(docs, compared).distinct().write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    groups = connected_components(_links(pairs, sets), f"{folder}/components")
    _open_pairs(members, groups, sets, folder).write.parquet(f"{folder}/open")
    more = _links(spark.read.parquet(f"{folder}/open"), sets)
    groups = connected_components(groups.toDF("a", "b").union(more), f"{folder}/all-components")
    ids = classes.select(*equal, "id").join(groups, classes["id"] == groups["node"], "left").select(*equal, F.coalesce("component", "id").alias("component_id"))
    found = signed.drop("bands").join(ids, equal, "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group that `find_groups` finds, and each of these once.

    Rows with the same doc_id and text are one document, and so are equal texts without doc_id.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    find_groups(docs).where("NOT kept").select("doc_id").distinct().write.parquet(folder)
    dropped, row = spark.read.parquet(folder), F.xxhash64("doc_id", "text").alias("__row")
    repeated = docs.select(row).groupBy("__row").agg(F.count("*").alias("n")).where("n > 1")
    marked = docs.select("*", row)
    marked = marked.withColumn("__open", KeyFilter(dropped, "doc_id").column("doc_id") | KeyFilter(repeated, "__row").column("__row"))
    once = marked.where("__open").dropDuplicates(["doc_id", "text"])
    rest = once.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return marked.where("NOT __open").select(*docs.columns).union(rest)
