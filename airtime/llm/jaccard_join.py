"""An exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros et al., 2012).

Shingles are globally ordered by ascending frequency. Two sets can meet the threshold only if their
short prefixes share a shingle. Documents with identical sets form one *member*; members with the
same size and prefix form one *group* and behave identically in every filter. Candidate pairs are
generated and filtered per group, then expanded to members and verified against their texts.

Thousands of near-duplicates would produce millions of pairs. To find connected components, each
group is therefore first compared with one *leader* per prefix shingle, which connects such a
cluster in linear time. The exact join then considers only pairs that are not yet connected.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from airtime.llm.bloom import apply_bloom_filter
from airtime.llm.corpus import (
    read_corpus_table,
    row_key,
    unique_column_name,
    whole_text,
)
from airtime.llm.tasks import TextBatch, iter_chunks, map_batches, map_texts
from airtime.llm.words import WordSpans, ngram_hashes
from airtime.operators.graph import connected_components
from airtime.operators.rows import prevent_filter_pushdown
from airtime.operators.skew import salted_join
from airtime.workspace import Scratch, materialize

_CELLS_PER_DOCUMENT = 16
_CELLS_PER_BLOCK = 1 << 16
_MAX_CELLS = 1 << 24
_LEVEL_BITS = 12
_LEVELS_PER_DOUBLING = 64
_SIGNATURE_SCHEMA = "doc_id long, row_key binary, size long, prefix array<long>, set_key binary, group_key binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and a shingle is ``words`` consecutive
    words. A shorter text is a single shingle. Null texts and texts without words never match.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Need at least one word, and a threshold above 0 and at most 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that matches do not depend on rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reachable(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes meet the threshold with ``overlap`` shared shingles."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= numerator * (size + other_size)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of a text with at least one word."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def hashed_sets(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        data = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        words = WordSpans.find(TextBatch(data, texts.offsets), ~is_space)
        word_hashes = words.hashes()
        ngrams = ngram_hashes(word_hashes, self.words)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start < self.words:
                yield ngram_hashes(word_hashes[start:stop], max(stop - start, 1))
            else:
                hashes = np.sort(ngrams[start : stop - self.words + 1])
                yield hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def _compute_frequency_levels(
    docs: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Compute the log-scaled, corpus-wide shingle frequency for each cell of a hash table.

    The table size is capped so it can be broadcast. Shingle order does not affect the matches; a
    good order only reduces the number of candidates.
    """
    target_cells = 1 << (docs.count() * _CELLS_PER_DOCUMENT).bit_length()
    num_cells = min(max(target_cells, _CELLS_PER_BLOCK), _MAX_CELLS)
    schema = "block int, counts binary"

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(num_cells, np.uint32)
        for batch in batches:
            for _, texts in iter_chunks(batch["text"]):
                hashes = np.concatenate(list(similarity.hashed_sets(texts)))
                np.add.at(counts, hashes.view(np.int64) & num_cells - 1, np.uint32(1))
        for block_id, block in enumerate(counts.reshape(-1, _CELLS_PER_BLOCK)):
            if block.any():
                # Byte-shuffle the counts so the high bytes form long, compressible runs of zeros.
                planes = block.view(np.uint8).reshape(_CELLS_PER_BLOCK, -1).T
                yield [[block_id], [zstandard.compress(planes.tobytes(), 1)]]

    def aggregate_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, compressed in zip(
                batch["block"].to_pylist(), batch["counts"]
            ):
                if block_id not in totals:
                    totals[block_id] = np.zeros(_CELLS_PER_BLOCK)
                planes = np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.uint8
                )
                totals[block_id] += (
                    planes.reshape(-1, _CELLS_PER_BLOCK).T.ravel().view(np.uint32)
                )
        for block_id, total in totals.items():
            levels = np.log2(1 + total - total.min()) * _LEVELS_PER_DOUBLING
            yield [[block_id], [levels.astype(np.uint16).tobytes()]]

    partial_counts = map_batches(
        docs.select(whole_text().alias("text")), count_shingles, schema
    )
    table = np.zeros((num_cells // _CELLS_PER_BLOCK, _CELLS_PER_BLOCK), np.uint16)
    for block_id, levels in map_batches(
        partial_counts.repartition("block"), aggregate_levels, schema
    ).collect():
        table[block_id] = np.frombuffer(levels, np.uint16)
    return table.ravel()


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each ``row``'s set ``size``, ``prefix``, and set and group fingerprints."""
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(docs, similarity)
    )
    numerator, denominator = similarity.ratio

    def compute_batch_signatures(texts: TextBatch, batch: pa.RecordBatch) -> list:
        levels, records = broadcast_levels.value, []
        for hashes in similarity.hashed_sets(texts):
            size = len(hashes)
            level = levels[hashes.view(np.int64) & len(levels) - 1]
            # Pack the level into the high bits, centred on zero so that signed integers sort by it.
            tokens = level.astype(np.int64) - (1 << _LEVEL_BITS - 1) << 64 - _LEVEL_BITS
            tokens |= (hashes >> np.uint64(_LEVEL_BITS)).view(np.int64)
            prefix = np.sort(tokens)[
                : size * (denominator - numerator) // denominator + 1
            ]
            set_key = hashlib.blake2b(hashes, digest_size=16).digest()
            group_key = hashlib.blake2b(
                np.append(prefix, size), digest_size=16
            ).digest()
            records.append((size, prefix, set_key, group_key))
        return [batch["doc_id"], batch["row_key"], *map(list, zip(*records))]

    signatures = map_texts(
        docs, ["doc_id", row_key()], compute_batch_signatures, _SIGNATURE_SCHEMA
    )
    return signatures.withColumn("row", monotonically_increasing_id())


def _as_other_side(df: DataFrame, *exclude: str) -> DataFrame:
    """Prefix all columns not in ``exclude`` with ``other_``, for the right side of a self-join."""
    return df.withColumnsRenamed(
        {c: f"other_{c}" for c in df.columns if c not in exclude}
    )


class _GroupedJoin:
    """The materialized tables of one join. Members and groups are identified by minimum row id.

    Joins on a shingle or a leader salt their hot keys. In the other joins both sides are
    materialized tables, so adaptive query execution can handle the skew.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
    ) -> None:
        self._docs = docs
        self._similarity = similarity
        self._store = scratch.store
        signatures = self._store(_compute_signatures(docs, similarity))
        non_empty = signatures.filter("size > 0")
        sets = non_empty.groupBy("group_key", "set_key").agg(
            F.min("row").alias("member")
        )
        groups = self._store(
            non_empty.groupBy("group_key").agg(
                F.min("row").alias("group"),
                first("size").alias("size"),
                first("prefix").alias("prefix"),
                (F.min("set_key") != F.max("set_key")).alias("has_several"),
            )
        )
        members = salted_join(sets, groups.select("group_key", "group"), "group_key")
        self.rows = signatures.select("row", "doc_id", "row_key", "size", "set_key")
        self.members = self._store(members.drop("group_key"))
        self._prefixes = groups.select("group", "size", "prefix")
        postings = groups.select("*", posexplode("prefix").alias("position", "token"))
        # Count a multi-member group's first shingle twice, so its members are paired together.
        token_count = F.sum(
            when(col("has_several") & (col("position") == 0), 2).otherwise(1)
        )
        shared_tokens = (
            postings.groupBy("token")
            .agg(token_count.alias("holders"))
            .filter("holders > 1")
        )
        postings = postings.select("token", "group", "size", "position")
        self._postings = self._store(
            salted_join(postings, shared_tokens, "token", "semi")
        )

    def _position_allows(self) -> Column:
        """Positional filter: check that enough shingles remain if this is the first shared one."""
        max_overlap = least(
            expr("size - position"), expr("other_size - other_position")
        )
        return self._similarity.reachable(max_overlap, col("size"), col("other_size"))

    def _prefixes_allow(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct group pairs whose prefixes do not rule out a match."""
        # Both sets are fully known up to the smaller of the two prefixes' last tokens.
        cutoff = least(element_at("prefix", -1), element_at("other_prefix", -1))

        def count_after_cutoff(side: str) -> Column:
            known_tokens = F.filter(f"{side}prefix", lambda token: token <= cutoff)
            return col(f"{side}size") - F.size(known_tokens)

        pairs = self._store(pairs.distinct())
        candidate_groups = pairs.select(
            explode(array("group", "other_group")).alias("group")
        )
        prefixes = apply_bloom_filter(self._prefixes, candidate_groups, "group")
        joined = pairs.join(prefixes, "group").join(
            _as_other_side(prefixes), "other_group"
        )
        prefix_overlap = F.size(array_intersect("prefix", "other_prefix"))
        max_overlap = prefix_overlap + least(
            count_after_cutoff(""), count_after_cutoff("other_")
        )
        can_match = self._similarity.reachable(
            max_overlap, col("size"), col("other_size")
        )
        return joined.filter(can_match).select(*pairs.columns)

    def leader_pairs(self) -> DataFrame:
        """Pair members with their group's first member, and groups with their shingles' leaders.

        A shingle's leader is the group with that shingle at the earliest relative position, and so
        the one with the least unique text.
        """
        leader = F.min(
            struct(col("position") / col("size"), "group", "size", "position")
        )
        leaders = self._postings.groupBy("token").agg(leader.alias("lead"))
        leaders = leaders.select("token", "lead.group", "lead.size", "lead.position")
        candidates = salted_join(
            self._postings, _as_other_side(leaders, "token"), "token"
        ).filter((col("group") != col("other_group")) & self._position_allows())
        within_group = self.members.filter("member != group").select("member", "group")
        return within_group.union(
            self._prefixes_allow(candidates.select("group", "other_group"))
        )

    def pairs_across(self, assignments: DataFrame) -> DataFrame:
        """Return all candidate pairs of members in different components.

        ``assignments`` is materialized and maps each ``member`` to its ``group`` and component
        (``part``). If two postings of a shingle are in different components, at least one is outside
        the component with the most postings of that shingle. Only those minority postings are
        joined to the rest, which avoids self-joining the largest component.
        """
        group_components = assignments.select("group", "part").distinct()
        postings = self._store(self._postings.join(group_components, "group"))
        sizes = postings.groupBy("token", "part").count()
        largest = sizes.groupBy("token").agg(
            F.max(struct("count", "part"))["part"].alias("part")
        )
        minority_postings = postings.join(
            self._store(largest), ["token", "part"], "anti"
        )
        candidates = salted_join(
            postings, _as_other_side(minority_postings, "token"), "token"
        ).filter((col("part") != col("other_part")) & self._position_allows())
        return (
            self._prefixes_allow(
                candidates.select("group", "part", "other_group", "other_part")
            )
            .join(assignments, ["group", "part"])
            .join(_as_other_side(assignments), ["other_group", "other_part"])
            .select("member", "other_member")
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates on unhashed shingles and return the matches with their ``jaccard``."""
        similarity, (numerator, denominator) = self._similarity, self._similarity.ratio

        def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                counts = []
                for texts in zip(batch["text"], batch["other_text"]):
                    left, right = (similarity.shingles(text.as_py()) for text in texts)
                    counts.append((len(left & right), len(left) + len(right)))
                overlap, total_size = np.array(counts).T
                yield [batch["low"], batch["high"], overlap, total_size - overlap]

        low = least(*candidates.columns)
        high = greatest(*candidates.columns)
        endpoints = candidates.select(low.alias("low"), high.alias("high")).distinct()
        endpoints = endpoints.withColumn("row", explode(array("low", "high")))
        endpoint_keys = self._store(
            endpoints.join(self.rows.select("row", "row_key"), "row")
        )
        keyed_texts = self._docs.select(
            row_key(), whole_text().cast("binary").alias("text")
        )
        texts = apply_bloom_filter(
            prevent_filter_pushdown(keyed_texts), endpoint_keys, "row_key"
        )
        pairs = (
            salted_join(endpoint_keys, texts, "row_key", one_per_key=True)
            .groupBy("low", "high")
            .agg(F.min("text").alias("text"), F.max("text").alias("other_text"))
        )
        return (
            map_batches(
                pairs, compute_overlaps, "low long, high long, common long, either long"
            )
            .filter(col("common") * denominator >= col("either") * numerator)
            .select("low", "high", (col("common") / col("either")).alias("jaccard"))
        )

    def _merged(self, assignments: DataFrame, edges: DataFrame) -> DataFrame:
        """Return ``assignments`` after merging the components connected by ``edges``."""
        low, high = (
            assignments.select(col("member").alias(side), "part")
            for side in ("low", "high")
        )
        component_edges = edges.join(low, "low").join(
            _as_other_side(high, "high"), "high"
        )
        roots = connected_components(component_edges.select("part", "other_part"))
        with_roots = assignments.join(
            roots.withColumnRenamed("node", "part"), "part", "left"
        )
        return self._store(
            with_roots.withColumn("part", coalesce("root", "part")).drop("root")
        )

    def components(self) -> DataFrame:
        """Return ``rows`` with their component's ``first`` row (its ``doc_id`` and ``row_key``)."""
        assignments = self.members.withColumn("part", col("member"))
        assignments = self._merged(assignments, self.verified(self.leader_pairs()))
        assignments = self._merged(
            assignments, self.verified(self.pairs_across(assignments))
        )
        return self.with_first_of_part(assignments)

    def with_first_of_part(self, assignments: DataFrame) -> DataFrame:
        """Add ``part`` and its ``first`` row to ``rows``. Rows without words are singletons."""
        assigned = self.rows.join(
            assignments.select("set_key", "part"), "set_key", "left"
        )
        assigned = self._store(assigned.withColumn("part", coalesce("part", "row")))
        first_row = F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias("first")
        return salted_join(assigned, assigned.groupBy("part").agg(first_row), "part")


def find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    The component id is the smallest doc_id in the row's connected component, and is null only if
    all of them are. Repeated rows match like any other duplicates, unless they have no words.
    """
    with Scratch(docs.sparkSession, "jaccard_join") as scratch:
        components = _GroupedJoin(docs, similarity, scratch).components()
        columns = col("size").alias("n_shingles"), col("first.doc_id").alias(
            "component_id"
        )
        return materialize(components.select("doc_id", *columns))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from rows to sets.

    A set is identified by its smallest doc_id. The first DataFrame has ``set_id``, ``other_set_id``
    and ``jaccard``; the second has ``doc_id`` and ``set_id``. The first has a row for every match,
    so use ``find_similar_components`` when the pairs themselves are not needed.
    """
    with Scratch(docs.sparkSession, "jaccard_join") as scratch:
        join = _GroupedJoin(docs, similarity, scratch)
        assignments = join.members.withColumn("part", col("member"))
        sets = join.with_first_of_part(assignments).withColumn(
            "set_id", col("first.doc_id")
        )
        sets = materialize(sets.select("row", "doc_id", "set_id"))
        low, high = (
            sets.select(col("row").alias(side), "set_id") for side in ("low", "high")
        )
        pairs = join.verified(join.pairs_across(assignments)).join(low, "low")
        ids = array_sort(array("set_id", "other_set_id"))
        pairs = pairs.join(_as_other_side(high, "high"), "high").select(
            ids[0].alias("set_id"), ids[1].alias("other_set_id"), "jaccard"
        )
        return materialize(pairs), sets.drop("row")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component (nulls last, ties broken by hash).

    Texts without words are kept, but rows with the same id and text are always deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    with Scratch(docs.sparkSession, "jaccard_join") as scratch:
        components = _GroupedJoin(docs, similarity, scratch).components()
        duplicates = components.filter(col("row_key") != col("first.row_key"))
        duplicate_keys = materialize(
            duplicates.select(col("row_key").alias(key_col)).distinct()
        )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys, key_col, "anti").drop(key_col)


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return find_similar_components(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=3, threshold=0.9)
    )
