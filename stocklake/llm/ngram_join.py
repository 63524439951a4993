"""Exact Jaccard join of documents by their word shingles.

The distance 1 - Jaccard is a metric, but texts that share nothing are all at
distance 1 from each other and from any pivot document.  So the space is first
cut into regions around single rare shingles: two linked documents differ in so
few shingles that their rarest ones must meet in a region.  Inside a region,
documents serve as pivots.  Those within the threshold of a pivot are linked;
by the triangle inequality, others can only be linked to each other if their
distances from the pivot differ by no more than the threshold.  So documents
that are still apart are compared within such windows, and boundary documents
go to each window they belong to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklake.llm.blocks import FILE_BLOCKS, corpus_totals, grow, shrink, totals_of
from stocklake.llm.components import connected_components
from stocklake.llm.text import BASE, mix, shingle_sets
from stocklake.session import fresh_path, passing_shuffles, ship_package, work_root

#: Documents with fewer shingles are joined over all of them, larger ones over a part of the shingles.
FEW = 100
#: Documents that meet the same pivots in one task, about; and pivots in a bundle.
MEETING = 4096
BUNDLE = 256
#: Members up to which a region is searched for sets that can't be linked there.
SMALL_REGION = 64
#: Bits of a set's mark.
MARK_BITS = 256
#: Shingles that a block of texts lists, about.
BLOCK_ENTRIES = 1 << 19
#: Shingles that a task counts at a time, about.
RANGE_ENTRIES = 1 << 20


def _cut(words: int, percent: int):
    """Blocks of texts: each one's number of shingles, a hash and a mark of their set, and the shingles that can lead to a region.

    Of a small set these are all shingles; of a large one those with a low hash, but
    never fewer than the set has rare places.  A set that a block holds several times
    lists them once.  A mark has a bit for each of MARK_BITS classes of shingles, set
    if the set has an odd number of them.
    """
    part = np.uint64(min(1.0, 1.5 * (1 - percent / 100)) * 2**63) * np.uint64(2)

    def keys(shingles: np.ndarray) -> list[np.ndarray]:
        few, many = 0 < len(shingles) <= FEW * 100 // percent, len(shingles) >= FEW
        low = max(int(np.searchsorted(shingles, part)), rare_places(len(shingles), percent))
        return [shingles if few else shingles[:0], shingles[:low] if many else shingles[:0]]

    def cut(batches):
        task, made, held, entries = TaskContext.get().partitionId() << 32, 0, [], 0

        def block():
            ids, text_keys, n, set_keys, marks, listed = (list(x) for x in zip(*held, strict=True))
            columns = [pa.concat_arrays(ids), pa.concat_arrays(text_keys), pa.array(sum(n, []), pa.int32()), pa.array(sum(set_keys, []), pa.int64()), pa.array(sum(marks, []), pa.binary())]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns]
            seen, sets = set(), []
            for key, found in zip(sum(set_keys, []), sum(listed, []), strict=True):
                sets.append([x[:0] for x in found] if key in seen else found)
                seen.add(key)
            kinds = [[x[k] for x in sets] for k in (0, 1)]
            held_bytes = [pa.array([[f(k) for k in kinds]], pa.list_(pa.binary())) for f in (lambda k: shrink(np.array([len(x) for x in k])), lambda k: np.concatenate(k).tobytes())]
            return pa.RecordBatch.from_arrays([pa.array([task + made], pa.int64()), *columns, *held_bytes], ["block", "ids", "text_keys", "n", "set_keys", "marks", "sizes", "keys"])

        for batch in batches:
            n, set_keys, marks, listed = [], [], [], []
            for s in shingle_sets(batch["text"], words):
                n.append(len(s))
                set_keys.append(int(mix(s * np.uint64(BASE)).sum(keepdims=True).view(np.int64)[0]) if len(s) else None)
                odd = np.bincount((s % np.uint64(MARK_BITS)).astype(np.int64), minlength=MARK_BITS) % 2
                marks.append(np.packbits(odd.astype(bool)).tobytes())
                listed.append(keys(s))
                entries += sum(map(len, listed[-1]))
            if n:
                held.append((batch["doc_id"], batch["text_key"], n, set_keys, marks, listed))
            if entries >= BLOCK_ENTRIES:
                yield block()
                made, held, entries = made + 1, [], 0
        if held:
            yield block()

    return cut


def rare_places(n: int, percent: int) -> int:
    """How many of a set's shingles, rarest first, must hold one of any linked set's as many."""
    return n - -(-percent * n // 100) + 1


def _set_bytes(words: int):
    @F.arrow_udf("binary")
    def set_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())

    return set_bytes


def _regions(blocks: DataFrame, percent: int) -> DataFrame:
    """Rows (region, doc, n, central, size): a set among its region's ``size``, which are two or more.

    ``central`` counts the regions of a set; one with few shingles of its own has many.
    Two sets that are alone in a region and too unequal in size to be linked are left out.
    """

    def listed(row):
        for keys in row["keys"]:
            yield np.unique(np.frombuffer(keys, np.uint64), return_counts=True)

    entries = blocks.agg(F.sum(F.aggregate("keys", F.lit(0).cast("long"), lambda n, k: n + F.octet_length(k)))).first()[0] or 0

    def placed(block: pa.Table, totals: pa.Table) -> pa.Table:
        row, out = block.to_pylist()[0], []
        n, docs = np.array(row["n"]), np.array([k or 0 for k in row["set_keys"]])
        rare = n - -(-percent * n // 100) + 1
        for kind, (sizes, keys) in enumerate(zip(row["sizes"], row["keys"], strict=True)):
            sizes, keys = grow(sizes).astype(np.int64), np.frombuffer(keys, np.uint64)
            owner = np.repeat(np.arange(len(n)), sizes)
            often = totals_of(totals, kind)[np.unique(keys, return_inverse=True)[1]]
            met = np.flatnonzero(often > 1)
            met = met[np.lexsort((keys[met], often[met], owner[met]))]
            many = np.bincount(owner[met], minlength=len(n))
            rank = np.arange(len(met)) - np.repeat(np.cumsum(many) - many, many) + 1
            mine = owner[met]
            kept = (sizes[mine] <= rare[mine]) | ((sizes - many)[mine] + rank <= rare[mine])
            met, mine = met[kept], mine[kept]
            out.append((mix(keys[met] * np.uint64(2) + np.uint64(kind)).view(np.int64), docs[mine], n[mine], np.bincount(mine, minlength=len(n))[mine]))
        region, doc, n, central = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"region": region, "doc": doc, "n": n.astype(np.int32), "central": central.astype(np.int64)})

    totals = corpus_totals(blocks.select("block", "keys"), listed, entries // 8, RANGE_ENTRIES)
    held = blocks.select("block", "n", "set_keys", "sizes", "keys").groupBy("block").cogroup(totals.select("block", "kind", "part", "totals").groupBy("block"))
    met = held.applyInArrow(placed, "region long, doc long, n int, central long").distinct().checkpoint()
    regions = met.groupBy("region").agg(F.count("*").alias("size"), F.min("n").alias("least"), F.max("n").alias("most"))
    return met.join(regions.where((F.col("size") > 2) | (F.col("size") == 2) & (100 * F.col("least") >= percent * F.col("most"))).select("region", "size"), "region")


def _with_partners(members: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The members (region, doc, n, central) that can have a link inside their region.

    Linked sets differ in few shingles, and their marks in no more bits than that.  In
    small regions all marks are compared; in larger ones every member stays.
    """

    def kept(batches):
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            region = rows["region"].to_numpy()
            # the last region may go on in the next batch
            whole = int(np.searchsorted(region, region[-1])) if len(region) else 0
            yield from chosen(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None:
            yield from chosen(rest)

    def chosen(rows: pa.Table):
        if not len(rows):
            return
        region, n = rows["region"].to_numpy(), rows["n"].to_numpy().astype(np.int64)
        marks = np.frombuffer(b"".join(rows["mark"].to_pylist()), np.uint64).reshape(len(rows), -1)
        partner = np.zeros(len(rows), bool)
        for apart in range(1, len(rows)):
            a = np.flatnonzero(region[apart:] == region[:-apart])
            if not len(a):
                break
            b = a + apart
            differ = np.maximum(np.bitwise_count(marks[a] ^ marks[b]).sum(1, dtype=np.int64), abs(n[a] - n[b]))
            near = differ * (100 + percent) <= (n[a] + n[b]) * (100 - percent)
            partner[a[near]] = partner[b[near]] = True
        yield from rows.select(["region", "doc", "n", "central"]).filter(pa.array(partner)).to_batches()

    small = members.where(F.col("size") <= SMALL_REGION).drop("size").join(marks, "doc").select("region", "doc", "n", "central", "mark")
    small = small.repartition("region").sortWithinPartitions("region").mapInArrow(kept, "region long, doc long, n int, central long")
    return small.union(members.where(F.col("size") > SMALL_REGION).drop("size"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``shared``, the number of common shingles, to pairs (pivot, doc).

    A pivot's rows are dealt out in lots of MEETING, each with its own copy of
    the pivot's set, and are read one by one.
    """
    lots = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / MEETING).alias("lots"))
    pairs = pairs.join(lots, "pivot").select("pivot", "doc", F.pmod(F.xxhash64("doc"), "lots").cast("int").alias("salt"))
    held = pairs.join(sets, "doc").select("pivot", "salt", "doc", "shingles")
    pivots = (
        pairs.select("pivot", "salt").distinct()
        .join(sets.select(F.col("doc").alias("pivot"), "shingles"), "pivot")
        .select("pivot", "salt", F.lit(None).cast("long").alias("doc"), "shingles")
    )

    def counted(batches):
        pivot = None
        for batch in batches:
            docs, shared, names = [], [], []
            for name, doc, held in zip(batch["pivot"].to_pylist(), batch["doc"].to_pylist(), batch["shingles"], strict=True):
                found = np.frombuffer(held.as_buffer(), np.uint64)
                if doc is None:
                    pivot = found.copy()
                else:
                    at = np.minimum(np.searchsorted(pivot, found), len(pivot) - 1)
                    names.append(name)
                    docs.append(doc)
                    shared.append(int((pivot[at] == found).sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(docs, pa.int64()), pa.array(shared, pa.int32())], ["pivot", "doc", "shared"]
            )

    rows = held.union(pivots).repartition("pivot", "salt").sortWithinPartitions("pivot", "salt", F.col("doc").asc_nulls_first())
    return rows.mapInArrow(counted, "pivot long, doc long, shared int")


def _links_to_bundles(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the pivots of bundles and the documents sent to them.

    A task holds one bundle's pivots, at most BUNDLE sets, and reads the
    documents one by one.  Of the links of a document, those that connect
    pivots already connected in the task are left out.
    """

    def linked(batches):
        now, names, sizes, held, index, root = None, [], [], [], None, []

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for batch in batches:
            a, b = [], []
            columns = (batch[c].to_pylist() for c in ("bundle", "salt", "pivot", "doc"))
            for bundle, salt, pivot, doc, raw in zip(*columns, batch["shingles"], strict=True):
                shingles = np.frombuffer(raw.as_buffer(), np.uint64)
                if (bundle, salt) != now:
                    now, names, sizes, held, index = (bundle, salt), [], [], [], None
                if pivot:
                    names.append(doc)
                    sizes.append(len(shingles))
                    held.append(shingles.copy())
                    continue
                if index is None:
                    everything, owner = np.concatenate(held), np.repeat(np.arange(len(held)), sizes)
                    order = np.argsort(everything, kind="stable")
                    index, root = (everything[order], owner[order], np.array(sizes)), list(range(len(names)))
                elements, owners, lengths = index
                low, high = np.searchsorted(elements, shingles), np.searchsorted(elements, shingles, "right")
                many = high - low
                at = np.arange(many.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many)
                shared = np.bincount(owners[at], minlength=len(lengths))
                near = [int(k) for k in np.flatnonzero(100 * shared >= percent * (lengths + len(shingles) - shared)) if names[k] != doc]
                for k in near:
                    if k == near[0] or find(k) != find(near[0]):
                        a.append(names[k])
                        b.append(doc)
                        root[find(k)] = find(near[0])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = rows.repartition("bundle", "salt").sortWithinPartitions("bundle", "salt", F.col("pivot").desc(), "doc")
    return dealt.mapInArrow(linked, "a long, b long")


def link_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents that the exact join connects.

    First every region's most central document is its pivot.  Regions that are
    then in several groups are merged around their largest group.  Every
    document outside that group becomes a pivot and meets all documents of the
    region whose distance from the centre lies within the window.
    """
    limit = 1 - percent / 100
    central = Window.partitionBy("region").orderBy(F.col("central").desc(), "doc")
    as_pivot = lambda rows: rows.withColumn("_place", F.row_number().over(central)).where("_place = 1").select(
        "region", F.col("doc").alias("pivot"), F.col("n").alias("pivot_n")
    )

    def distances(rows: DataFrame, pivots: DataFrame) -> DataFrame:
        pairs = rows.join(pivots, "region").where("doc <> pivot").select("pivot", "doc", "n", "pivot_n").distinct().checkpoint()
        found = _compared(pairs.select("pivot", "doc"), sets).join(pairs, ["pivot", "doc"])
        return found.withColumn("united", F.col("n") + F.col("pivot_n") - F.col("shared")).checkpoint()

    alike = 100 * F.col("shared") >= percent * F.col("united")
    pivots = as_pivot(members).checkpoint()
    links = distances(members, pivots).where(alike).select(F.col("pivot").alias("a"), F.col("doc").alias("b"))

    groups = connected_components(links).select(F.col("node").alias("doc"), F.col("component").alias("group"))
    rest = members.join(pivots.select("region", F.col("pivot").alias("doc")), ["region", "doc"], "left_anti")
    rest = rest.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc")).checkpoint()
    sizes = rest.groupBy("region", "group").agg(F.count("*").alias("size")).groupBy("region").agg(
        F.max_by("group", F.struct("size", "group")).alias("largest"), F.count("*").alias("groups")
    )
    merged = (
        rest.join(sizes.where("groups > 1"), "region").groupBy(F.col("largest").alias("region"), "doc")
        .agg(F.first("n").alias("n"), F.first("group").alias("group"), F.max("central").alias("central")).checkpoint()
    )
    centres = as_pivot(merged.where("group = region")).checkpoint()
    away = distances(merged, centres).select("pivot", "doc", (1 - F.col("shared") / F.col("united")).alias("away"))
    placed = (
        merged.join(centres, "region").join(away, ["pivot", "doc"], "left")
        .select("region", "doc", "group", F.coalesce("away", F.lit(0.0)).alias("away")).checkpoint()
    )

    by_distance = Window.partitionBy("region").orderBy("away", "doc")
    placed = placed.join(placed.groupBy("region").agg(F.ceil(F.count("*") / MEETING).alias("lots")), "region")
    outside = placed.where("group <> region").withColumn("bundle", F.floor((F.row_number().over(by_distance) - 1) / BUNDLE))
    outside = outside.withColumn("bundle", F.xxhash64("region", "bundle")).checkpoint()
    windows = outside.groupBy("region", "bundle").agg((F.min("away") - limit - 1e-9).alias("from"), (F.max("away") + limit + 1e-9).alias("to"))
    salt = F.pmod(F.xxhash64("doc"), "lots").cast("int")
    met = placed.join(windows, "region").where("away between `from` and `to`").select("bundle", salt.alias("salt"), F.lit(False).alias("pivot"), "doc")
    held = outside.select("bundle", F.explode(F.sequence(F.lit(0), F.col("lots").cast("int") - 1)).alias("salt"), F.lit(True).alias("pivot"), "doc")
    return links.union(_links_to_bundles(met.union(held).join(sets, "doc"), percent)).checkpoint()


def join_by_shingles(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are alike: (doc_id, n_shingles, component_id).

    Two documents are linked if their sets' intersection has at least
    ``percent`` hundredths of their union.  There is a row for each row of
    ``docs``, of which doc_id and text are read; component_id is the smallest
    doc_id that links reach.  A text with fewer words than a shingle has one
    shingle; texts without words, null among them, are linked with nothing.  A
    row without doc_id keeps a null component_id if nothing it reaches has one.
    doc_id may have any type that can be ordered.
    """
    ship_package(docs.sparkSession)
    work_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    text_key = F.xxhash64("text").alias("text_key")
    spark, path, found = docs.sparkSession, fresh_path(docs.sparkSession, "shingles"), fresh_path(docs.sparkSession, "wanted")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("*", text_key).mapInArrow(
        _cut(words, percent), f"block long, ids array<{kind}>, text_keys array<long>, n array<int>, set_keys array<long>, marks array<binary>, sizes array<binary>, keys array<binary>"
    ).write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(path)
    blocks = spark.read.parquet(path)
    features = blocks.select(F.inline(F.arrays_zip(F.col("ids").alias("doc_id"), F.col("text_keys").alias("text_key"), "n", F.col("set_keys").alias("set_key"))))
    marks = blocks.select(F.inline(F.arrays_zip(F.col("set_keys").alias("doc"), F.col("marks").alias("mark")))).where("doc is not null").dropDuplicates(["doc"])
    with passing_shuffles(spark):
        members = _with_partners(_regions(blocks, percent).checkpoint(), marks, percent).checkpoint()
        # a written table, so that Spark knows its size when it chooses how to find the texts
        features.join(members.select(F.col("doc").alias("set_key")), "set_key", "left_semi").groupBy("set_key").agg(F.min("text_key").alias("text_key")).write.parquet(found)
        # a set has one text key here, so copies are dropped where the join has put them
        sets = (
            docs.select(text_key, "text").join(spark.read.parquet(found), "text_key").dropDuplicates(["text_key"])
            .select(F.col("set_key").alias("doc"), _set_bytes(words)("text").alias("shingles")).checkpoint()
        )
        groups = connected_components(link_sets(members, sets, percent)).withColumnRenamed("node", "set_key")
    slim = features.select("doc_id", F.col("n").alias("n_shingles"), "set_key").join(groups, "set_key", "left")
    slim = slim.withColumn("component", F.coalesce("component", "set_key"))
    lowest = slim.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return slim.join(lowest, "component", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
