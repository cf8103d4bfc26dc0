"""Corpus-wide exact and near-duplicate line removal, using only DataFrame functions.

Exact duplicates are collapsed first, so each distinct line is hashed into a MinHash signature of
its character shingles only once. Lines that share an LSH band are verified by exact Jaccard
similarity, and union-find groups the matches into connected components. The first line of each
component, ordered by ``doc_id`` and position, is kept.
"""

from __future__ import annotations

import functools
import itertools
import operator
import random
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatehub.llm.corpus import version
from estatehub.llm.linking import cluster_bucket_members
from estatehub.llm.staging import staged_steps
from estatehub.llm.texts import whole
from estatehub.operators.joins import lookup, bloom_filter_join

TRIM_CHARS = " \t\r"
# Lines are shingled in UTF-32, whose fixed width gives constant-time access to the n-th character.
BYTES_PER_CHAR = 4
# Number of shingles hashed per row, to amortize the per-row aggregation cost. Does not affect the
# signatures.
SHINGLES_PER_ROW = 8
# Number of 64-bit words in the bitmap sketch used to prefilter pairs. Must be a power of two.
BITMAP_WORDS = 32
SEED = 5
_SIZE_SUM_SQL = "sketch_a.size + sketch_b.size"


def _split_lines(text: Column | str) -> Column:
    return F.split(whole(text), "\n")


def _trim_line(line: Column) -> Column:
    """Trim a line. Trimming indexes every character, so check the ends for padding first."""
    checks = [
        check(char) for check in (line.startswith, line.endswith) for char in TRIM_CHARS
    ]
    is_padded = functools.reduce(operator.or_, checks)
    return F.when(is_padded, F.btrim(line, F.lit(TRIM_CHARS))).otherwise(line)


def find_first_occurrences(lines: DataFrame, content_col: str) -> DataFrame:
    """Return the first position, `content_col` and count per 128-bit digest (``high``, ``low``)."""
    return (
        lines.groupBy("high", "low")
        .agg(
            F.expr(f"min(struct(version.*, number, {content_col})) first"),
            F.expr("count(*) copies"),
        )
        .select("high", "low", "copies", "first.*")
    )


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose Jaccard similarity on `shingle`-character shingles is at least `threshold`.

    A shorter line is treated as a single shingle. With the defaults, a pair exactly at the
    threshold shares a band with probability about 0.995, and a pair at 0.9 with probability 0.9999.

    The signature is a one-permutation MinHash: hashes are split into `bands` times `rows` bins and
    the minimum of each bin is kept. An empty bin is filled from another bin, chosen the same way
    for all lines (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing",
    2017).
    """

    threshold: float = 0.8
    shingle: int = 8
    bands: int = 10
    rows: int = 4

    def _encoded(self, line: str) -> str:
        return f"encode({line}, 'UTF-32')"

    def _last_start(self, encoded: str) -> str:
        return f"greatest(length({encoded}) - {self.shingle * BYTES_PER_CHAR}, 0) + 1"

    def _shingle(self, encoded: str, start: str) -> str:
        return f"substring({encoded}, {start}, {self.shingle * BYTES_PER_CHAR})"

    def signed_lines(self, documents: DataFrame) -> DataFrame:
        """Return the first occurrence of each distinct non-blank line with its LSH ``buckets``."""
        # Select the version first: alongside a generator, it would be recomputed from the full text
        # for every line.
        lines = (
            documents.select(version(), "text")
            .select(
                "version", F.posexplode(_split_lines("text")).alias("number", "line")
            )
            .withColumn("line", _trim_line(F.col("line")))
            .filter("line != ''")
            .withColumns(
                {"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(SEED), "line")}
            )
        )
        return self._banded(find_first_occurrences(lines, "line"))

    def _banded(self, lines: DataFrame) -> DataFrame:
        """Replace each digest's ``line`` with ``buckets``, one LSH bucket key per band."""
        extra_cols = [
            name for name in lines.columns if name not in ("high", "low", "line")
        ]
        stride = SHINGLES_PER_ROW * BYTES_PER_CHAR
        num_bins = self.bands * self.rows
        offset_bits = 31 - num_bins.bit_length()
        bin_width = 1 << offset_bits
        modulus = num_bins << offset_bits
        starts = (
            f"least(start + {shift}, last)"
            for shift in range(0, stride, BYTES_PER_CHAR)
        )
        # Equivalent to `pmod` without its sign check, which causes branch mispredictions.
        hashes = {
            f"h{n}": F.expr(
                f"nvl(int((hash({shingle}) + {2 * modulus}L) % {modulus}), 0)"
            )
            for n, shingle in enumerate(
                self._shingle("encoded", start) for start in starts
            )
        }
        # A row's hashes hit only a few bins, so a bitmask lets the other bins skip the comparisons.
        bin_mask = " | ".join(
            f"shiftleft(1L, shiftright({name}, {offset_bits}))" for name in hashes
        )

        def build_bin_min_sql(n: int) -> str:
            # Only hashes in this bin XOR to less than `bin_width`. Bins 64 apart share a mask bit.
            offsets = ", ".join(f"{name} ^ {n * bin_width}" for name in hashes)
            is_bin_hit = f"reached & shiftleft(1L, {n}) != 0"
            min_offset = (
                f"min(least({bin_width}, {offsets})) FILTER (WHERE {is_bin_hit})"
            )
            return f"IF({min_offset} < {bin_width}, {min_offset}, NULL) AS bin{n}"

        extra_aggs = (
            f"max({name}) FILTER (WHERE start = 1) AS {name}" for name in extra_cols
        )
        return (
            lines.withColumn("encoded", F.expr(self._encoded("line")))
            .withColumn("last", F.expr(self._last_start("encoded")))
            .withColumn("start", F.expr(f"explode(sequence(1, last, {stride}))"))
            .withColumns(hashes)
            .withColumn("reached", F.expr(bin_mask))
            .groupBy("high", "low")
            .agg(*map(F.expr, [*extra_aggs, *map(build_bin_min_sql, range(num_bins))]))
            .selectExpr("high", "low", *extra_cols, f"{self._buckets()} AS buckets")
        )

    def _buckets(self) -> str:
        """Build SQL for the band keys. Each empty (null) bin probes all bins in its own order."""
        bins = [f"bin{n}" for n in range(self.bands * self.rows)]
        rng = random.Random(SEED)

        def build_bands(minima: Iterable[str]) -> list[str]:
            return [
                f"array({', '.join(rows)})"
                for rows in itertools.batched(minima, self.rows)
            ]

        probe_orders = ([bin_col, *rng.sample(bins, len(bins))] for bin_col in bins)
        dense_bands = build_bands(
            f"coalesce({', '.join(order)})" for order in probe_orders
        )
        dense_keys = f"transform(array({', '.join(dense_bands)}), (band, n) -> xxhash64(n, band))"
        # Spark interprets a lambda and its input (no codegen), so lines with no empty bin skip it.
        direct_keys = ", ".join(
            f"xxhash64({n}, {band})" for n, band in enumerate(build_bands(bins))
        )
        return f"IF({' | '.join(bins)} IS NULL, {dense_keys}, array({direct_keys}))"

    def _hashes(self, line: str) -> str:
        """Build SQL for the 64-bit hash of each shingle in a line."""
        starts = f"sequence(1, {self._last_start('line')}, {BYTES_PER_CHAR})"
        hashes = f"transform({starts}, at -> xxhash64({self._shingle('line', 'at')}))"
        # A lambda copies a binary column on every call, so the line is bound to a variable first.
        return f"transform(array({self._encoded(line)}), line -> {hashes})[0]"

    def sketched(self, texts: DataFrame) -> DataFrame:
        """Add a ``sketch``: a bitmap with one bit toggled per distinct shingle, and their count."""
        words = (
            f"nvl(bit_xor(bit) FILTER (WHERE word = {n}), 0)"
            for n in range(BITMAP_WORDS)
        )
        sketches = (
            texts.repartition("node")
            .selectExpr("node", f"array_distinct({self._hashes('text')}) AS codes")
            .selectExpr("node", "explode_outer(codes) AS code")
            .selectExpr(
                "node",
                f"shiftright(nvl(code, 0), 6) & {BITMAP_WORDS - 1} AS word",
                "shiftleft(1L, int(nvl(code, 0) & 63)) AS bit",
            )
            .groupBy("node")
            .agg(F.expr(f"array({', '.join(words)}, count(*)) AS sketch"))
        )
        return texts.join(sketches, "node")

    def unpacked(self, stored: DataFrame) -> DataFrame:
        """Convert each stored ``sketch`` to a struct with non-nullable fields.

        With null and bounds checks on every word, the generated code that compares two sketches
        would exceed the JVM's 8,000-byte limit for JIT-compiling a method.
        """
        names = [*(f"w{n}" for n in range(BITMAP_WORDS)), "size"]
        fields = ", ".join(
            f"nvl(get(sketch, {n}), 0) AS {name}" for n, name in enumerate(names)
        )
        return stored.withColumn("sketch", F.expr(f"struct({fields})"))

    def could_be_alike(self) -> Column:
        """Prefilter by Hamming distance: each differing bit implies a shingle in only one line."""
        distance = " + ".join(
            f"bit_count(sketch_a.w{n} ^ sketch_b.w{n})" for n in range(BITMAP_WORDS)
        )
        max_distance = (
            F.expr(_SIZE_SUM_SQL) * (1 - self.threshold) / (1 + self.threshold)
        )
        return F.expr(distance) <= F.ceil(max_distance)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Add an ``alike`` flag to rows with the ``text`` and ``sketch`` of lines ``a`` and ``b``.

        A line without a sketch has a sketch size of 0. Its distinct shingles are counted here,
        unless the pair misses the threshold even when duplicate shingles are included.
        """

        def meets_threshold(template: str) -> Column:
            sizes = (
                f"nvl(nullif(sketch_{x}.size, 0), size({template.format(x)}))"
                for x in "ab"
            )
            return F.expr(f"({' + '.join(sizes)} - either) / either") >= self.threshold

        is_match = meets_threshold("codes_{}") & meets_threshold(
            "array_distinct(codes_{})"
        )
        return (
            pairs.withColumns(
                {f"codes_{side}": F.expr(self._hashes(f"text_{side}")) for side in "ab"}
            )
            .withColumn("either", F.size(F.array_union("codes_a", "codes_b")))
            .withColumn("alike", is_match)
        )

    def prefixes(self, texts: DataFrame) -> DataFrame:
        """Return each line's rarest shingles across `texts`, for prefix filtering.

        A prefix holds one more shingle than a matching line can lack, so the rarest shingle shared
        by two matching lines is in both prefixes. The shorter line can have even fewer unshared
        shingles, so there it falls in the shorter prefix flagged ``is_early`` (Xiao, Wang, Lin and
        Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
        """
        hashed = texts.selectExpr(
            "node", f"array_distinct({self._hashes('text')}) AS codes"
        )
        tokens = hashed.selectExpr(
            "node", "size(codes) AS size", "explode_outer(codes) AS token"
        )
        with_counts = lookup(tokens, tokens.groupBy("token").count(), "token", "inner")
        rank = (
            F.row_number().over(Window.partitionBy("node").orderBy("count", "token"))
            - 1
        )
        max_unshared = F.col("size") * (1 - self.threshold)
        is_early = F.col("before") <= F.ceil(max_unshared / (1 + self.threshold))
        ranked = with_counts.withColumn("before", rank).filter(
            F.col("before") <= F.ceil(max_unshared)
        )
        return ranked.select("node", "token", is_early.alias("is_early"))


def _select_representative_lines(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the ``numbers`` of the lines that represent a component, per document ``version``."""
    with staged_steps(documents) as steps:
        # Frequent lines get the lowest node IDs and so become bucket leaders, because their
        # variants tend to be similar to them.
        node_id = "monotonically_increasing_id() - shiftleft(bigint(log2(copies)), 56) AS node"
        # Parquet writes and reads flat columns much faster than an array.
        bands = {f"band{n}": F.col("buckets")[n] for n in range(similarity.bands)}
        signatures = steps.keep(
            similarity.signed_lines(documents)
            .withColumns(bands)
            .selectExpr(node_id, "struct(doc_id, digest) AS version", "number", *bands)
        )
        positions = signatures.drop(*bands)

        def fetch_texts(nodes: DataFrame) -> DataFrame:
            requested = bloom_filter_join(positions, nodes, "node").groupBy("version")
            requested = requested.agg(
                F.collect_list(F.struct("node", "number")).alias("wanted")
            )
            return (
                bloom_filter_join(
                    documents.select(version(), "text"),
                    steps.keep(requested),
                    "version",
                )
                .select("wanted", _split_lines("text").alias("lines"))
                .selectExpr(
                    "inline(transform(wanted, w -> struct(w.node, lines[w.number] line)))"
                )
                .select("node", _trim_line(F.col("line")).alias("text"))
                .dropDuplicates(["node"])
            )

        members = signatures.select("node", F.explode(F.array(*bands)).alias("bucket"))
        roots = cluster_bucket_members(members, fetch_texts, similarity, steps)
        clustered = roots.selectExpr(
            "root", "explode(array(node, root)) AS node"
        ).distinct()
        clustered = steps.keep(bloom_filter_join(positions, clustered, "node"))
        first_nodes = clustered.groupBy("root").agg(
            F.expr("min_by(node, struct(version, number)) AS node")
        )
        duplicates = clustered.join(first_nodes, "node", "left_anti")
        return steps.result(_exclude_duplicate_line_numbers(positions, duplicates))


def _exclude_duplicate_line_numbers(
    positions: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the line ``numbers`` in `positions` but not in `duplicates`, per ``version``."""
    # Each line toggles a bit in its document's bitmap, so a duplicate's second row clears it again.
    bits = F.expr("bit_xor(shiftleft(1L, number % 64)) AS bits")
    line_numbers = "filter(sequence(word * 64, last), n -> getbit(bits, n % 64) = 1)"
    return (
        positions.select("version.*", "number")
        .union(duplicates.select("version.*", "number"))
        .repartition("digest", "doc_id")
        .groupBy("digest", "doc_id", F.shiftright("number", 6).alias("word"))
        .agg(bits, F.max("number").alias("last"))
        .groupBy("digest", "doc_id")
        .agg(F.expr(f"flatten(collect_list({line_numbers})) AS numbers"))
        .selectExpr("struct(doc_id, digest) AS version", "numbers")
    )


def _rebuild_documents(documents: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each original ``row`` with its new ``text``, ``lines_kept`` and ``lines_removed``."""
    rows = documents.select(F.struct("*").alias("row"), version())
    representatives = _select_representative_lines(
        documents.select("doc_id", "text"), similarity
    )
    blank_indices = F.transform(
        "lines", lambda line, n: F.when(_trim_line(line) == "", n)
    )
    return (
        lookup(rows, representatives, "version")
        .select(
            "row",
            _split_lines("row.text").alias("lines"),
            F.coalesce("numbers", F.array()).alias("kept"),
        )
        .withColumn(
            "shown", F.sort_array(F.concat("kept", F.array_compact(blank_indices)))
        )
        .selectExpr(
            "row",
            r"IF(row.text IS NULL, NULL, array_join(transform(shown, n -> lines[n]), '\n')) text",
            "size(kept) AS lines_kept",
            "size(lines) - size(shown) AS lines_removed",
        )
    )


def dedup_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``lines_kept`` and ``lines_removed``.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept and are
    not counted, and a null text stays null. A null ``doc_id`` sorts first. Rows with the same ID
    and text are treated as one document and get the same result. Lines are compared in full,
    regardless of length.
    """
    rewritten = _rebuild_documents(documents.select("doc_id", "text"), similarity)
    return rewritten.select("row.doc_id", "text", "lines_kept", "lines_removed")


def drop_duplicate_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate ``text`` as in `dedup_lines`, preserving all other columns.

    A document is dropped if all of its non-blank lines were removed as duplicates.
    """
    rewritten = _rebuild_documents(documents, similarity).filter(
        "lines_kept > 0 OR lines_removed = 0"
    )
    updated = rewritten.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return updated.select("row.*")
