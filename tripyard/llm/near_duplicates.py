"""Link documents whose sets of word n-grams have a high Jaccard similarity.

1. One pass turns every text into its set of n-gram hashes and keeps only a digest of
   the set and a few keys, each the hash of one part of the set.  Equal digests are
   equal sets; one document stands for them from here on.
2. Documents that share a key may be similar.  Their components, found on narrow
   rows, are the groups in which all links lie.  Large groups are dealt into blocks.
3. Each block is read into a prefix tree of ordered n-gram sets.  A lookup walks
   shared beginnings once and leaves a branch as soon as the n-grams that remain
   cannot reach the required overlap; every link is decided on the full sets.
4. Documents of different blocks that share a key and are not linked yet are compared
   by looking the one up in the tree of the other's block.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.joins import bounded_broadcast
from tripyard.llm import tables
from tripyard.llm.components import connected_components
from tripyard.llm.words import LOWER, SPACED_WORD, SpanHash, mix, text_slices, windows, word_spans

#: Keys per set and size class; sets that would need more are represented by this many parts.
MAX_PARTS = 32
#: Up to this many parts, one may well be empty in both of two similar sets.
FEW_PARTS = 12


def ngram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every text, one text after the other, and where
    each text's set begins.  A text with fewer words has its whole sequence as one."""
    n = len(offsets) - 1
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, SPACED_WORD)
    words_at = np.searchsorted(starts, offsets)
    words = SpanHash(data).of(starts, ends)
    grams, first = windows(words, words_at, size)
    text = np.searchsorted(words_at, first, "right") - 1
    short = np.flatnonzero((np.diff(words_at) > 0) & (np.diff(words_at) < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = words_at[short] + k < words_at[short + 1]
        whole[there] = mix(whole[there] + words[words_at[short[there]] + k] + np.uint64(k + 1))
    grams = np.concatenate([grams, whole])
    text = np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(n + 1))


def part_keys(grams: np.ndarray, text: np.ndarray, count: np.ndarray, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar sets share at least one, and the text each belongs to.

    Similar sets of at most s n-grams differ in at most d = 2s(1-t)/(1+t) of them.
    Dealt by hash into d + 1 parts, one part is the same in both, so its hash is a
    common key.  Parts hold about ten n-grams, which texts that merely share a
    passage do not have in common.  The number of parts depends on a size class; a
    set takes part in its own class and the next, where all similar sets meet.

    An empty part says nothing about a set, so it gives no key.  A small set that has
    one gives its first n-grams in the order of their hashes as well: more of them
    than a similar set can lack, so the lowest common n-gram is among them in both.
    """
    t = min_percent / 100
    step = -np.log(t) * 1.0001
    able = count >= t / (1 - t) - 1e-9  # smaller sets are similar only if equal
    grade = np.floor(np.log(np.maximum(count, 1)) / step).astype(np.int64)
    keys, owners = [], []
    gaps = np.zeros(len(count), bool)
    for own_class in (grade, grade + 1):
        parts = np.floor(2 * np.exp((own_class + 1) * step) * (1 - t) / (1 + t)).astype(np.int64) + 1
        part = ((grams >> np.uint64(17)) % parts[text].astype(np.uint64)).astype(np.int64)
        use = np.flatnonzero((part < MAX_PARTS) & able[text])
        total = np.zeros((len(count), MAX_PARTS), np.uint64)
        np.add.at(total, (text[use], part[use]), mix(grams[use]))
        named = mix(own_class.astype(np.uint64) + np.uint64(1))[:, None] + np.arange(MAX_PARTS, dtype=np.uint64)
        some = (total != 0) & able[:, None]
        gaps |= able & (parts <= FEW_PARTS) & (some.sum(axis=1) < parts)
        keys.append(mix(total + mix(named))[some])
        owners.append(np.repeat(np.arange(len(count)), some.sum(axis=1)))
    place = np.arange(len(grams)) - (np.cumsum(count) - count)[text]
    leading = gaps[text] & (place <= (count * (100 - min_percent) // 100)[text])
    keys, owners = np.concatenate([*keys, grams[leading]]), np.concatenate([*owners, text[leading]])
    order = np.argsort(owners, kind="stable")
    return keys[order], owners[order]


def sketch(docs: DataFrame, size: int, min_percent: int) -> DataFrame:
    """doc_id, n_shingles, two digests of the set, and the keys it shares with similar sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch):
                n = last - first
                grams, at = ngram_sets(data, offsets, size)
                count = np.diff(at)
                digests = []
                for salt in (1, 2):
                    total = np.zeros(len(grams) + 1, np.uint64)
                    np.cumsum(mix(grams + np.uint64(salt)), out=total[1:])
                    digests.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
                keys, owners = part_keys(grams, np.repeat(np.arange(n), count), count, min_percent)
                ends = np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64)))
                columns = [batch.column(0).slice(first, n), pa.array(count), *map(pa.array, digests), keys]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest_a", "digest_b", "keys"])

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


class _Branch:
    """A run of n-grams shared by all sets below it, and what follows it."""

    __slots__ = ("grams", "next", "shortest", "longest", "group", "members")

    def __init__(self, grams: array, size: int, group: int):
        self.grams, self.next, self.shortest, self.longest = grams, {}, size, size
        self.group: int | None = group  # of all sets below, or None if they differ
        self.members: list[int] = []


class PrefixTree:
    """Sets of n-grams in one order, joined into groups by similarity.

    N-grams are given by rank, the rarest first: a similar set has one of the first
    few n-grams of a path, so only paths listed under an own n-gram are entered, and
    texts that merely share a passage do not meet.  Ranks below ``single`` occur in
    one set of the tree only, so they lead nowhere but for sets from outside.
    """

    def __init__(self, min_percent: int, single: int):
        self.percent, self.single, self.groups, self.root = min_percent, single, [], _Branch(array("i"), 0, 0)
        self.root.shortest, self.root.group = 1 << 62, None
        self.entries: dict[int, set[int]] = defaultdict(set)  # n-gram -> first n-grams of paths
        self.only_entry = np.full(single, -1, np.int32)  # the same for n-grams of one set

    def find(self, group: int) -> int:
        while self.groups[group] != group:
            self.groups[group] = self.groups[self.groups[group]]
            group = self.groups[group]
        return group

    def add(self, ranks: np.ndarray, group: int | None = None) -> int:
        """Insert a set and link it with all groups that hold a similar one, unless its
        group is known; returns its number."""
        me = len(self.groups)
        self.groups.append(me if group is None else group)
        path = array("i", np.sort(ranks).astype(np.int32).tobytes())
        if group is None:
            self._link(path, len(path), me)
        self._insert(path, self.find(me), me)
        for gram in path[: len(path) * (100 - self.percent) // 100 + 1]:
            if gram >= self.single:
                self.entries[gram].add(path[0])
            else:
                self.only_entry[gram] = path[0]
        return me

    def look_up(self, ranks: np.ndarray, size: int, group: int) -> None:
        """Link a set of ``size`` n-grams, of which the tree knows ``ranks``, without inserting it."""
        self.groups.append(group)
        self._link(array("i", np.sort(ranks).astype(np.int32).tobytes()), size, len(self.groups) - 1)

    def _required(self, a: int, b: int) -> int:
        # 100 * overlap >= percent * (a + b - overlap)
        return -(-self.percent * (a + b) // (100 + self.percent))

    def _link(self, path: array, size: int, me: int) -> None:
        own, ranks = frozenset(path), np.array(path, np.int32)
        entered = set().union(*(self.entries[gram] for gram in path if gram in self.entries))
        entered.update(self.only_entry[ranks[ranks < self.single]].tolist())
        entered.discard(-1)
        stack = [(self.root.next[first], 0, 0) for first in entered]
        while stack:
            branch, shared, depth = stack.pop()
            if branch.group is not None and self.find(branch.group) == self.find(me):
                continue
            # A set below may lack only so many n-grams; most branches lack more at once.
            spare = branch.longest - self._required(size, branch.longest) - depth + shared
            if spare < 0 or (spare < len(branch.grams) and own.isdisjoint(branch.grams[: spare + 1])):
                continue
            shared += len(own.intersection(branch.grams))
            depth += len(branch.grams)
            left = len(path) - int(np.searchsorted(ranks, branch.grams[-1], "right"))
            if shared + min(left, branch.longest - depth) < self._required(size, max(branch.shortest, depth)):
                continue
            if branch.members and shared >= self._required(size, depth):
                for other in branch.members:
                    self.groups[self.find(other)] = self.find(me)
            stack.extend((b, shared, depth) for b in branch.next.values())

    def _insert(self, path: array, group: int, me: int) -> None:
        at, i, size = self.root, 0, len(path)
        while i < size:
            branch = at.next.get(path[i])
            if branch is None:
                branch = at.next[path[i]] = _Branch(path[i:], size, group)
                branch.members.append(me)
                return
            same = 0
            for a, b in zip(branch.grams, path[i:], strict=False):
                if a != b:
                    break
                same += 1
            if same < len(branch.grams):
                upper = _Branch(branch.grams[:same], size, group)
                upper.shortest, upper.longest, upper.group = branch.shortest, branch.longest, branch.group
                branch.grams = branch.grams[same:]
                upper.next[branch.grams[0]] = branch
                at.next[path[i]] = branch = upper
            branch.shortest, branch.longest = min(branch.shortest, size), max(branch.longest, size)
            if branch.group is None or self.find(branch.group) != group:
                branch.group = None
            at, i = branch, i + same
        at.members.append(me)


def similar_within_blocks(texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """id -> component for rows (group, block, visits, doc_id, known, text).

    A block's own rows are held in a tree; rows that visit it are looked up one by one.
    The id is the component that a row is known to be in, or else its doc_id.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            groups, blocks, visits, ids, known = (batch.column(k).to_pylist() for k in range(5))
            for first, last, data, offsets in text_slices(batch):
                grams, at = ngram_sets(data, offsets, size)
                for i in range(first, last):
                    yield (groups[i], blocks[i]), visits[i], ids[i], known[i], grams[at[i - first] : at[i - first + 1]]

    def components_of(members: Iterator[tuple]) -> dict[int, int]:
        numbers: dict[int, int] = {}  # id -> number in the tree
        for visits, same in groupby(members, key=lambda row: row[1]):
            if not visits:
                own, known, sets = zip(*(row[2:] for row in same), strict=True)
                grams, times = np.unique(np.concatenate(sets), return_counts=True)
                rank = np.empty(len(grams), np.int32)
                rank[np.argsort(times, kind="stable")] = np.arange(len(grams))
                tree = PrefixTree(min_percent, int((times == 1).sum()))
                for doc_id, component, own_grams in zip(own, known, sets, strict=True):
                    group = None if component is None else numbers.setdefault(component, len(tree.groups))
                    me = tree.add(rank[np.searchsorted(grams, own_grams)], group)
                    if component is None and numbers.setdefault(doc_id, me) != me:  # rows that share an id
                        tree.groups[tree.find(me)] = tree.find(numbers[doc_id])
                del own, known, sets
                continue
            for _, _, _, component, own_grams in same:
                at = np.minimum(np.searchsorted(grams, own_grams), len(grams) - 1)
                group = numbers.setdefault(component, len(tree.groups))
                tree.look_up(rank[at[grams[at] == own_grams]], len(own_grams), group)
        lowest: dict[int, int] = {}
        for name, k in numbers.items():
            root = tree.find(k)
            lowest[root] = min(name, lowest.get(root, name))
        return {name: lowest[tree.find(k)] for name, k in numbers.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        components: list[int] = []
        for _, members in groupby(rows(batches), key=lambda row: row[0]):
            found = components_of(members)
            ids += found.keys()
            components += found.values()
            if len(ids) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(components)], ["id", "component"])
                ids, components = [], []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(components)], ["id", "component"])

    dealt = texts.repartition("group", "block").sortWithinPartitions("group", "block", "visits", "doc_id")
    return dealt.select("group", "block", "visits", "doc_id", "known", "text").mapInArrow(run, "id long, component long")


def _visits(members: DataFrame, keys: DataFrame, all_members: bool) -> DataFrame:
    """The rows that similar_within_blocks needs to link blocks of one group.

    Where a key occurs in several components, all but the most frequent one visit the
    other blocks that have the key: with one member each, or with all of them.
    """
    held = keys.join(bounded_broadcast(members), "doc_id")
    parts = held.groupBy("key", "known").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"), F.collect_set("block").alias("blocks")
    )
    open_keys = parts.groupBy("key").agg(
        F.max(F.struct("n", "known"))["known"].alias("main"),
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks"),
        F.count("*").alias("components"),
    )
    open_keys = tables.saved(open_keys.where("components > 1").drop("components"), "open-keys")
    held = held.join(bounded_broadcast(open_keys), "key")
    guests = held.where("known <> main")
    if not all_members:
        guests = guests.join(parts.select("key", "known", F.col("first").alias("doc_id")), ["key", "known", "doc_id"], "left_semi")
    guests = guests.select("doc_id", "group", "known", F.col("block").alias("home"), F.explode("blocks").alias("block"))
    guests = guests.where("block <> home").select("doc_id", "group", "block", "known", F.lit(True).alias("visits"))
    return held.select("doc_id", "group", "block", "known", F.lit(False).alias("visits")).union(guests).distinct()


def similar_within_groups(
    texts: DataFrame, groups: DataFrame, keys: DataFrame, size: int, min_percent: int, block_ngrams: int
) -> DataFrame:
    """doc_id -> component for the candidate groups (doc_id, n_shingles, group)."""
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block_ngrams).alias("n_blocks"))
    large = tables.saved(sizes.where("n_blocks > 1"), "large-groups")
    block = F.coalesce(F.pmod(F.xxhash64("doc_id"), "n_blocks"), F.lit(0)).alias("block")
    members = groups.join(bounded_broadcast(large), "group", "left").select("doc_id", "group", block, "n_blocks")
    members = tables.saved(members, "group-blocks")

    def linked(rows: DataFrame) -> DataFrame:
        # Few texts have a candidate partner; while their list is small, the others stay put.
        return similar_within_blocks(texts.join(bounded_broadcast(rows), "doc_id"), size, min_percent)

    first = members.select("doc_id", "group", "block", F.lit(None).cast("long").alias("known"), F.lit(False).alias("visits"))
    found = linked(first).select(F.col("id").alias("doc_id"), "component")
    if not large.limit(1).count():
        return found
    found = tables.saved(found, "block-links")
    # One member of each component joins most of them; what is left is compared in full.
    for all_members in (False, True):
        split = members.where("n_blocks IS NOT NULL").join(found, "doc_id")
        split = tables.saved(split.select("doc_id", "group", "block", F.col("component").alias("known")), "split-groups")
        edges = linked(tables.saved(_visits(split, keys, all_members), "visits"))
        joined = connected_components(edges.select(F.col("id").alias("a"), F.col("component").alias("b")))
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("root"))
        found = found.join(bounded_broadcast(joined), "component", "left")
        found = tables.saved(found.select("doc_id", F.coalesce("root", "component").alias("component")), "block-links")
    return found


def link_similar_documents(docs: DataFrame, size: int = 5, min_percent: int = 80, block_ngrams: int = 4_000_000) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links).

    Two documents link when 100 * |common n-grams| >= min_percent * |all n-grams|,
    over lower-cased words.  Null texts and texts without words have empty sets and
    link with nothing; equal rows form one component.  Document ids are integers;
    null ids are left out of links.  Sets too large for MAX_PARTS parts of their own are
    compared by a sample of parts: a pair at exactly the threshold is then missed with
    a chance of about one in two million, a closer one far less often.  A task holds
    the sets of about ``block_ngrams`` n-grams at a time, however many texts are alike.
    """
    sketches = tables.saved(sketch(docs, size, min_percent), "sketches")
    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = sets.groupBy("n_shingles", "digest_a", "digest_b").agg(F.min("doc_id").alias("first_id"))
    chosen = sets.join(same.select("first_id").distinct(), F.col("doc_id") == F.col("first_id"), "left_semi")
    keys = chosen.select("doc_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("top")).where("hub <> top")
    edges = keys.join(hubs, "key").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    groups = sets.join(bounded_broadcast(groups), "doc_id").groupBy("doc_id", "group").agg(F.max("n_shingles").alias("n_shingles"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    linked = similar_within_groups(texts, groups, keys, size, min_percent, block_ngrams)
    linked = linked.groupBy(F.col("doc_id").alias("first_id")).agg(F.min("component").alias("component"))
    return (
        sketches.join(same, ["n_shingles", "digest_a", "digest_b"], "left")
        .join(linked, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 90 percent of their three-word n-grams."""
    return link_similar_documents(tables.documents(spark, root), size=3, min_percent=90)
