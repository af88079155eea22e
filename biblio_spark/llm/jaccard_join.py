"""Exact self-join of documents on the Jaccard similarity of their word shingles.

One minus the Jaccard similarity is a metric, so documents can be joined by
pivots: a document's distance to a pivot bounds its distance to everything
near that pivot. In a corpus nearly all distances are 1, though, and a pivot
far from everything tells nothing. So the first regions are made such that no
linked pair is separated and unrelated documents do not meet:

1. The space of shingle hashes is cut into more parts than two linked sets can
   have differences (sizes in one class give the number). Some part must then
   hold the same shingles in both sets; documents with an equal part share a
   region. Documents with equal sets are joined beforehand and go on as one.
2. In a region of a few documents each is compared with each, first by a short
   sketch that gives a lower bound of their distance. In a larger one,
   the document that shares most regions becomes the pivot and is compared with
   all others. That gives the links with the pivot.
3. By the triangle inequality, two documents that are not both linked with their
   pivot can only be linked if they differ from it in much the same way. What is
   left of a large region is split by these differences, a document at the
   border of several smaller regions goes to each of them, and these are joined.

Connected components of the links are computed at the end.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblio_spark.llm.components import connected_components
from biblio_spark.llm.row_results import as_small_side, quoted
from biblio_spark.llm.word_hashes import WordSlice, hashed_words, mix, prefix_sums, runs

SPARE_PARTS = 2
PAIRED_DOCUMENTS = 32
SIGNATURES_AT_ONCE = 1 << 20
KEY_BYTES = 5
KEY_BITS = np.uint64(8 * KEY_BYTES)
PACKED = T.StructType([T.StructField("partition", T.IntegerType()), *[T.StructField(c, T.BinaryType()) for c in ("keys", "marks", "sets")]])
_UPPER = [1]
while _UPPER[-1] < 1 << 40:
    _UPPER.append(max(_UPPER[-1] + 1, _UPPER[-1] * 3 // 2))
LARGEST_OF_CLASS = np.array(_UPPER)


def _shingle_sets(words: WordSlice, length: int) -> list[np.ndarray]:
    """The sorted different shingles of each text; a text with fewer words is one shingle."""
    total, sums = len(words.hashes), prefix_sums(words.hashes)
    at = np.arange(max(0, total - length + 1))
    shingles = runs(sums, at, at + length)
    sets = []
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if high - low >= length:
            sets.append(np.unique(shingles[low : high - length + 1]))
        else:
            sets.append(runs(sums, np.array([low]), np.array([high])) if high > low else np.empty(0, np.uint64))
    return sets


@lru_cache(maxsize=256)
def _parts(size_class: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Lower ends of the parts of the hash space for a size class, a salt for each part, and how many parts are spare.

    There are at least as many spare parts as nearly every set of the class has
    empty ones. More parts leave more of them empty, hence the few repetitions.
    """
    differences = (100 - percent) * int(LARGEST_OF_CLASS[size_class]) // percent
    smallest, spare = int(LARGEST_OF_CLASS[max(size_class - 1, 0)]), SPARE_PARTS
    for _ in range(8):
        count = differences + 1 + spare
        empty = count * math.exp(-smallest / count)
        spare = max(spare, math.ceil(empty + 3 * math.sqrt(empty))) if differences else spare
    count = differences + 1 + spare
    ends = np.array([(k << 64) // count for k in range(count)], np.uint64)
    return ends, mix(np.arange(count, dtype=np.uint64) + np.uint64(size_class << 40) + np.uint64(1)), spare


def _classes(shingles: np.ndarray, percent: int) -> list[int]:
    """The size class of a set, and all below it that partners can be in."""
    own, lowest = np.searchsorted(LARGEST_OF_CLASS, [len(shingles), -(-percent * len(shingles) // 100)]).tolist()
    return list(range(own, lowest - 1, -1))


def _signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One hash per part of the set, for each of its size classes.

    One part more than the spare ones is equal in two linked sets. Unrelated sets
    can meet in an empty part, so these only count for sets that have more empty
    parts than there are spare ones.
    """
    if not len(shingles):
        return shingles
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    found = []
    for size_class in _classes(shingles, percent):
        ends, salts, spare = _parts(size_class, percent)
        cuts = np.append(np.searchsorted(shingles, ends), len(shingles))
        parts, empty = mix(mix(sums[cuts[1:]] - sums[cuts[:-1]]) ^ salts), cuts[1:] == cuts[:-1]
        found.append(parts if empty.sum() > spare else parts[~empty])
    return np.concatenate(found)


def _least_shared(shingles: np.ndarray, percent: int) -> int:
    """How many signatures at least the set has in common with each set that it is linked with."""
    least = len(shingles) + 1
    for size_class in _classes(shingles, percent) if len(shingles) else ():
        ends, _, spare = _parts(size_class, percent)
        cuts = np.append(np.searchsorted(shingles, ends), len(shingles))
        least = min(least, spare + 1 - int((cuts[1:] == cuts[:-1]).sum()))
    return max(least, 1)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*values, np.empty(0, np.uint64)]).view(np.int64)))


def _set_hashes(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64))


def _parities(shingles: np.ndarray) -> bytes:
    """Whether the number of shingles with the same last hash bits is odd, as a bit for each value of these.

    An element that only one of two sets has changes one bit, so two sets differ
    in at least as many elements as their parities do in bits.
    """
    n_bits = max(64, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    counts = np.bincount((shingles & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits(counts & 1, bitorder="little").tobytes()


@F.pandas_udf(T.LongType())
def _least_apart(parities: pd.Series, others: pd.Series) -> pd.Series:
    """A lower bound of the number of elements that only one of two sets has."""
    found = []
    for pair in zip(parities, others, strict=True):
        short, long = sorted((np.frombuffer(p, np.uint8) for p in pair), key=len)
        while len(long) > len(short):
            long = long[: len(long) // 2] ^ long[len(long) // 2 :]
        found.append(int(np.bitwise_count(short ^ long).sum()))
    return pd.Series(found, dtype="int64")


def shingle_profiles(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """(id, n_shingles, set, least_shared, parities): the size of every text's shingle set, a hash of the whole set,
    how many signatures a linked set shares, and a sketch."""
    schema = T.StructType([*[T.StructField(c, T.LongType()) for c in ("id", "n_shingles", "set", "least_shared")], T.StructField("parities", T.BinaryType())])

    def run(batches):
        for batch in batches:
            for words in hashed_words(batch.column(1), lower=True):
                sets = _shingle_sets(words, length)
                columns = [batch.column(0).slice(words.first_text, len(words)), pa.array([len(s) for s in sets], pa.int64()), _set_hashes(sets)]
                columns.append(pa.array([_least_shared(s, percent) for s in sets], pa.int64()))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(map(_parities, sets), pa.binary())], names=schema.names)

    return documents.mapInArrow(run, schema)


def _packed(signatures: np.ndarray, sets: np.ndarray, partitions: int) -> pa.RecordBatch:
    """One row for each partition: its signatures without the bits that name it, and the sets they come from.

    A signature takes five bytes and a mark that says if its set is the next one,
    so a shuffle moves a third of what rows of two numbers would take.
    """
    partition = (signatures >> KEY_BITS).astype(np.int64) % partitions
    order = np.lexsort((sets, partition))
    partition, sets = partition[order], sets[order]
    keys = signatures[order].view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    first = np.flatnonzero(np.diff(partition, prepend=-1))
    new_set = np.diff(sets, prepend=~sets[:1]) != 0
    new_set[first] = True
    columns = [[], [], []]
    for low, high in zip(first.tolist(), [*first[1:].tolist(), len(order)], strict=True):
        marks = new_set[low:high]
        for column, values in zip(columns, (keys[low:high], marks, sets[low:high][marks]), strict=True):
            column.append(values.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(partition[first], pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], names=PACKED.names)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys and sets of packed rows."""
    keys, marks, sets = (np.frombuffer(b"".join(batch.column(k).to_pylist()), kind) for k, kind in ((1, np.uint8), (2, np.uint8), (3, np.uint64)))
    whole = np.zeros((len(marks), 8), np.uint8)
    whole[:, :KEY_BYTES] = keys.reshape(-1, KEY_BYTES)
    return whole.reshape(-1).view(np.uint64), sets[np.cumsum(marks, dtype=np.int64) - 1]


def _different(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of key and set in order, each once."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
    return keys[new], sets[new]


def shared_regions(texts: DataFrame, length: int, percent: int, partitions: int) -> DataFrame:
    """(region, id): the part signatures that different shingle sets have in common, with the hashes of these sets.

    Signatures meet in ``partitions`` tasks by their leading bits. A task keeps
    each pair of signature and set once, however many copies a text has.
    """

    def pack(batches):
        signatures, sets, waiting = [], [], 0
        for batch in batches:
            for words in hashed_words(batch.column(0), lower=True):
                found = _shingle_sets(words, length)
                of_set = [_signatures(s, percent) for s in found]
                signatures += of_set
                sets.append(np.repeat(_set_hashes(found).to_numpy().view(np.uint64), [len(s) for s in of_set]))
                waiting += len(sets[-1])
                if waiting >= SIGNATURES_AT_ONCE:
                    yield _packed(np.concatenate(signatures), np.concatenate(sets), partitions)
                    signatures, sets, waiting = [], [], 0
        if waiting:
            yield _packed(np.concatenate(signatures), np.concatenate(sets), partitions)

    def meet(batches):
        keys, sets, settled, partition = np.empty(0, np.uint64), np.empty(0, np.uint64), 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            partition = batch.column(0)[0].as_py()
            more_keys, more_sets = _unpacked(batch)
            keys, sets = np.concatenate([keys, more_keys]), np.concatenate([sets, more_sets])
            if len(keys) > 2 * settled + SIGNATURES_AT_ONCE:
                keys, sets = _different(keys, sets)
                settled = len(keys)
        keys, sets = _different(keys, sets)
        same = keys[1:] == keys[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False) if len(keys) else np.empty(0, bool)
        regions, sets = mix(keys[shared] + (np.uint64(partition) << KEY_BITS)).view(np.int64), sets[shared].view(np.int64)
        for at in range(0, len(regions), SIGNATURES_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + SIGNATURES_AT_ONCE]) for c in (regions, sets)], names=["region", "id"])

    packed = texts.select("text").mapInArrow(pack, PACKED)
    return packed.repartitionById(partitions, F.col("partition")).mapInArrow(meet, "region long, id long")


def shingle_sets(texts: DataFrame, length: int) -> DataFrame:
    """(id, shingles): the sorted shingle hashes of every text, under the hash of the whole set."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])

    def run(batches):
        for batch in batches:
            for words in hashed_words(batch.column(0), lower=True):
                sets = _shingle_sets(words, length)
                yield pa.RecordBatch.from_arrays([_set_hashes(sets), _lists(sets)], names=schema.names)

    return texts.select("text").mapInArrow(run, schema)


def _worth_comparing(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``around`` a pivot, and those of the others that may be linked by common regions, sizes and parities.

    A pair that never meets in a large region shares as many small ones as linked
    sets have signatures in common (or one less, if two of these look alike); one that does is settled around that region's pivot.
    """
    around, others = pairs.where("around"), pairs.where("not around")
    numbers = sets.select(F.col("set").alias("id"), F.col("n_shingles").alias("size"), F.col("least_shared").alias("least"))
    both = others.join(numbers, "id").join(numbers.toDF("pivot", "pivot_size", "pivot_least"), "pivot")
    near = both.where((F.col("shared") + 1 >= F.greatest("least", "pivot_least")) & (F.least("size", "pivot_size") * 100 >= F.greatest("size", "pivot_size") * percent))
    near = _near_by_parities(near.select("id", "pivot", "around"), "id", "pivot", sets, percent)
    return near.union(around.select("id", "pivot", "around"))


def _near_by_parities(pairs: DataFrame, one: str, other: str, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets, named by the columns ``one`` and ``other``, whose sketches don't show that they differ too much."""
    sketches = sets.select("set", "n_shingles", "parities")
    both = pairs.join(sketches.toDF(one, "_size", "_parities"), one).join(sketches.toDF(other, "_other_size", "_other_parities"), other)
    near = both.where(_linked(F.col("_size") + F.col("_other_size"), _least_apart("_parities", "_other_parities"), percent))
    return near.select(*pairs.columns)


def _meet_pivots(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with both set sizes, the number of shingles that only one has, and (``around`` a pivot) those shingles."""
    of_pivot = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    both = pairs.join(sets, "id").join(of_pivot, "pivot")
    size, pivot_size = F.size("shingles"), F.size("pivot_shingles")
    common = F.size(F.array_intersect("shingles", "pivot_shingles"))
    apart = F.when(F.col("around"), F.concat(*[F.sort_array(F.array_except(a, b)) for a, b in (("shingles", "pivot_shingles"), ("pivot_shingles", "shingles"))]))
    return both.select(
        "id", "pivot", "around", size.alias("size"), pivot_size.alias("pivot_size"), (size + pivot_size - 2 * common).alias("n_apart"), apart.alias("apart")
    )


def _unsettled(members: DataFrame) -> DataFrame:
    """Members of the regions that hold documents of several components."""
    mixed = members.groupBy("region").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return members.join(mixed.select("region"), "region")


def _linked(sizes, apart, percent: int):
    """Whether two sets of ``sizes`` elements together, of which ``apart`` are in one only, are similar enough."""
    return (sizes - apart) * 100 >= (sizes + apart) * percent  # twice the intersection and twice the union


def _links_around_pivots(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that met the same pivot and are not both linked with it.

    With D the difference of a document to the pivot, two documents differ by
    |Dx| + |Dy| less twice what Dx and Dy have in common. By the triangle
    inequality, linked documents that are not both linked with the pivot must
    have a number of elements in common. With the elements in one order for all,
    they then share one of their first. Each element makes a region of the
    documents that have it among those; a document at the border of several
    belongs to each. Shingles that the pivot lacks are rare and come first, and
    the document with the smaller difference needs fewer elements, so regions
    stay small.
    """
    size, length = F.col("size"), F.size("apart")
    most = F.floor(size * (100 - percent) / percent)  # elements that can tell a linked pair apart
    unlinked = F.floor((100 - percent) / (100 + percent) * (size * percent / 100 + F.col("pivot_size")) - 1e-9) + 1
    shared_if_smaller = F.greatest(F.lit(1), F.ceil((length + F.greatest(length, unlinked) - most) / 2))
    shared_if_larger = F.greatest(F.lit(1), length - most)
    roles = met.select("*", (length - shared_if_smaller + 1).alias("few"), (length - shared_if_larger + 1).alias("many"))
    first = F.slice("apart", F.lit(1), F.greatest(F.lit(0), F.greatest("few", "many")).cast("int"))
    members = roles.select("pivot", "id", "component", "size", length.alias("n_apart"), "few", "many", F.posexplode(first).alias("place", "element"))
    members = members.withColumn("from_here", F.col("n_apart") - F.col("place"))
    told = ("id", "component", "size", "n_apart", "from_here")
    smaller = members.where("place < few").select("pivot", "element", *told)
    larger = members.where("place < many").select("pivot", "element", *[F.col(c).alias(f"other_{c}") for c in told])
    # If this is the first element that a pair has in common, at most what follows in both is common too.
    least_apart = F.col("n_apart") + F.col("other_n_apart") - 2 * F.least("from_here", "other_from_here")
    possible = _linked(F.col("size") + F.col("other_size"), least_apart, percent)
    pairs = smaller.join(larger, ["pivot", "element"]).where("component != other_component and n_apart <= other_n_apart").where(possible)
    # Any common pivot tells how two sets differ, so a pair that met around several is compared once.
    ends = F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id")
    found = pairs.select("pivot", *ends).groupBy("id", "other_id").agg(F.min("pivot").alias("pivot"))
    # The differences themselves are long, so they only join the pairs that may be linked by their parities.
    found = _near_by_parities(found, "id", "other_id", sets, percent).select("pivot", "id", "other_id").checkpoint()
    differences = met.select("pivot", "id", "size", "apart")
    both = found.join(differences, ["pivot", "id"])
    both = both.join(differences.toDF("pivot", "other_id", "other_size", "other_apart"), ["pivot", "other_id"])
    apart = F.size("apart") + F.size("other_apart") - 2 * F.size(F.array_intersect("apart", "other_apart"))
    return both.where(_linked(F.col("size") + F.col("other_size"), apart, percent)).select("id", F.col("other_id").alias("pivot")).distinct()


def _connected_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members with their number of regions, without the sets that have too few of them to be linked with any other."""
    regions = members.groupBy("id").agg(F.count(F.lit(1)).alias("regions"))
    least = sets.select(F.col("set").alias("id"), "least_shared")
    enough = regions.join(least, "id").where(F.col("regions") + 1 >= F.col("least_shared"))
    return members.join(enough.select("id", "regions"), "id")


def _candidates(members: DataFrame) -> DataFrame:
    """(id, pivot, around, shared): the pairs to compare in all regions, and how many regions they share;
    ``around`` where a region is split around its pivot."""
    # A document close to many others shares more regions with them and makes the better pivot.
    central = F.max_by("id", F.struct("regions", -F.col("id")))
    pivots = members.groupBy("region").agg(central.alias("pivot"), F.count(F.lit(1)).alias("documents"))
    members = members.join(pivots, "region")
    to_pivot = members.where(F.col("documents") > PAIRED_DOCUMENTS).where("id != pivot").select("id", "pivot", F.lit(True).alias("around"))
    small = members.where(F.col("documents") <= PAIRED_DOCUMENTS).select("region", "id")
    inside = small.join(small.select("region", F.col("id").alias("pivot")), "region").where("id > pivot").select("id", "pivot", F.lit(False).alias("around"))
    return to_pivot.union(inside).groupBy("id", "pivot").agg(F.max("around").alias("around"), F.count(F.lit(1)).alias("shared"))


def _links(pairs: DataFrame, shingles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, pivot): links between different sets that connect all that the regions behind ``pairs`` can connect."""
    met = _meet_pivots(pairs, shingles).checkpoint()
    links = met.where(_linked(F.col("size") + F.col("pivot_size"), F.col("n_apart"), percent)).select("id", "pivot")
    around = met.where("around")
    if around.isEmpty():
        return links
    components = connected_components(links).select(F.col("node").alias("id"), "component")
    around = around.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    unsettled = _unsettled(around.withColumn("region", F.col("pivot"))).checkpoint()
    return links.union(_links_around_pivots(unsettled, sets, percent))


def near_duplicate_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """(id, n_shingles, component_id) for each document: the size of its shingle set and the smallest id it is linked with.

    Two documents are linked if their common shingles are at least ``percent``
    of all shingles of both; links chain. Letters A-Z count as a-z. A text with
    fewer than ``shingle_words`` words is one shingle; null texts and texts
    without words have none and link with nothing. Repeated rows give repeated
    results. Below 60 % the result stays exact, but many sets then meet in parts
    that both leave empty, so far more of them are compared.
    """
    texts = documents.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).alias("text"))
    profiles = shingle_profiles(texts, shingle_words, percent).checkpoint()
    # From here on a set goes by its hash, so documents with equal sets are one.
    shingles_in_all = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    partitions = max(documents.sparkSession.sparkContext.defaultParallelism, shingles_in_all // (2 * SIGNATURES_AT_ONCE) + 1)
    members = shared_regions(texts, shingle_words, percent, partitions).checkpoint()
    different = profiles.where("n_shingles > 0").groupBy("set")
    sets = different.agg(*[F.min(c).alias(a) for c, a in (("id", "first"), ("n_shingles", "n_shingles"), ("least_shared", "least_shared"))], F.first("parities").alias("parities")).checkpoint()
    members = _connected_members(members, sets).checkpoint()
    pairs = _worth_comparing(_candidates(members).checkpoint(), sets, percent).checkpoint()
    compared = pairs.select(F.explode(F.array("id", "pivot")).alias("set")).distinct()
    needed = sets.join(compared, "set").select(F.col("first").alias("id")).distinct().checkpoint()
    shingles = shingle_sets(texts.join(as_small_side(needed), "id"), shingle_words).checkpoint()
    components = connected_components(_links(pairs, shingles, sets, percent)).withColumnRenamed("node", "set")
    joined = sets.select("set", "first").join(components, "set", "left").withColumn("component", F.coalesce("component", "set")).checkpoint()
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("set", "component_id")
    return profiles.select("id", "n_shingles", "set").join(named, "set", "left").select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
