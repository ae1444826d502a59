"""Column expressions for diffing documents using invertible Bloom lookup table (IBLT) sketches of their paragraphs.

Each paragraph digest is hashed into three cells. Subtracting two sketches cancels the paragraphs they share. The
difference is decoded by peeling: a pure cell holds a single digest, and removing that digest from its other cells
exposes more pure cells (Eppstein et al., "What's the Difference?", 2011). A fixed-size fingerprint can therefore
identify the paragraphs that differ between two versions, regardless of document length. If too many differ, decoding
fails and is retried with larger sketches.

A sketch is stored as a sorted array of its non-empty cells. All operations are row-local and take O(n log n) per pass.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.llm.columns import let

NUM_HASHES = 3
INITIAL_WIDTH = 16
GROWTH_FACTOR = 8
SKETCH_SCHEMA = "array<struct<cell: long, count: long, digests: long, checks: int>>"

_MAX_RETRIES = 12
_PEEL_ROUNDS_PER_ATTEMPT = 16


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's trimmed, non-blank lines, or an empty array for null text."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r")),
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def build_sketch(digests: Column, width: Column | int = INITIAL_WIDTH) -> Column:
    """Build a sketch with ``width`` cells per hash function. Equal texts give equal sketches; empty texts give no cells."""
    return _sum_by_cell(_build_cell_entries(digests, 1, F.lit(width)))


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch as comma-separated hexadecimal ``cell:count:digests:checks`` entries in square brackets."""
    fields = ("cell", "count", "digests", "checks")
    cells = F.transform(
        sketch, lambda cell: F.concat_ws(":", *(F.hex(cell[field]) for field in fields))
    )
    return F.concat(F.lit("["), F.lower(F.array_join(cells, ",")), F.lit("]"))


def parse_sketch(text: Column) -> Column:
    """Parse a sketch from the output of ``serialize_sketch``."""
    cells = F.transform(
        F.regexp_extract_all(text, F.lit("[0-9a-f:]+"), 0),
        lambda cell: F.split(cell, ":"),
    )
    parsed_cells = F.transform(
        cells, lambda cell: F.struct(*(F.conv(cell[i], 16, -10) for i in range(4)))
    )
    return parsed_cells.cast(SKETCH_SCHEMA)


def decode_difference(
    old_sketch: Column, new_sketch: Column, width: Column | int = INITIAL_WIDTH
) -> Column:
    """Return the digests ``removed`` and ``added`` between two equal-width sketches, and whether decoding is ``complete``."""
    negated = F.transform(
        new_sketch,
        lambda cell: _make_cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    empty_array = F.array().cast("array<long>")
    initial_state = _make_peel_state(
        _sum_by_cell(F.concat(old_sketch, negated)),
        empty_array,
        empty_array,
        F.lit(False),
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _PEEL_ROUNDS_PER_ATTEMPT),
        initial_state,
        lambda state, _: F.when(state["over"], state).otherwise(
            _peel_once(state, F.lit(width))
        ),
        lambda state: F.struct(
            state["removed"].alias("removed"),
            state["added"].alias("added"),
            (F.size(state["cells"]) == 0).alias("complete"),
            F.lit(width).cast("long").alias("width"),
        ),
    )


def build_fingerprint(text: Column) -> Column:
    """Return a struct of a text's sketch (``table``) and the ``digests`` needed to rebuild it at a larger width."""
    return let(
        paragraph_digests(text),
        lambda digests: F.struct(
            digests.alias("digests"), build_sketch(digests).alias("table")
        ),
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compare two ``build_fingerprint`` results, retrying with larger sketches until the difference fully decodes.

    Returns the fields of ``decode_difference`` plus ``likeness``, the Jaccard similarity of the paragraph sets (1 for
    two empty texts). Paragraph order and duplicate paragraphs are ignored.
    """

    def retry_decode(versions: Column, failed_diff: Column) -> Column:
        num_paragraphs = F.size(versions[0]["digests"]) + F.size(versions[1]["digests"])
        # Sketches are sparse, so there is no extra cost in jumping to a width that allows every paragraph to differ.
        return let(
            F.greatest(failed_diff["width"] * GROWTH_FACTOR, num_paragraphs),
            lambda width: decode_difference(
                build_sketch(versions[0]["digests"], width),
                build_sketch(versions[1]["digests"], width),
                width,
            ),
        )

    def with_similarity(versions: Column, diff: Column) -> Column:
        old_count = F.size(versions[0]["digests"])
        similarity = F.try_divide(
            old_count - F.size(diff["removed"]), old_count + F.size(diff["added"])
        )
        return diff.withField("likeness", F.coalesce(similarity, F.lit(1.0)))

    return let(
        F.array(old, new),
        lambda versions: F.aggregate(
            F.array_repeat(F.lit(0), _MAX_RETRIES),
            decode_difference(versions[0]["table"], versions[1]["table"]),
            lambda diff, _: F.when(diff["complete"], diff).otherwise(
                retry_decode(versions, diff)
            ),
            lambda diff: with_similarity(versions, diff),
        ),
    )


def _make_cell(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.hash(digest), 1)


def _cell_index(digest: Column, hash_idx: Column, width: Column) -> Column:
    """Return a digest's cell index for one hash function. Each has its own subtable, so a digest's cells are distinct."""
    return hash_idx * width + F.pmod(F.xxhash64(digest, hash_idx.cast("long")), width)


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    def build_entries(digest: Column) -> Column:
        indices = (
            _cell_index(digest, F.lit(hash_idx), width)
            for hash_idx in range(NUM_HASHES)
        )
        return F.array(
            *(
                _make_cell(index, F.lit(sign).cast("long"), digest, _checksum(digest))
                for index in indices
            )
        )

    return F.flatten(F.transform(digests, build_entries))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell index and drop cells that cancel to zero."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        digests, checksums = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digests", "checks")
        )
        return _make_cell(
            acc["cell"], acc["count"] + entry["count"], digests, checksums
        )

    def aggregate_cells(sorted_entries: Column) -> Column:
        def sum_run(start: Column, end: Column) -> Column:
            num_remaining = F.coalesce(end, F.size(sorted_entries)) - start - 1
            merged = F.aggregate(
                F.slice(sorted_entries, start + 2, num_remaining),
                sorted_entries[start],
                merge_entry,
            )
            return F.when(num_remaining == 0, sorted_entries[start]).otherwise(merged)

        indices = F.transform(sorted_entries, lambda _, i: i)
        run_starts = F.filter(
            indices,
            lambda i: (i == 0)
            | (sorted_entries[i]["cell"] != sorted_entries[i - 1]["cell"]),
        )
        return let(
            run_starts,
            lambda starts: F.transform(
                starts, lambda start, i: sum_run(start, F.get(starts, i + 1))
            ),
        )

    return F.filter(
        let(F.sort_array(entries), aggregate_cells),
        lambda cell: (cell["digests"] != 0) | (cell["count"] != 0),
    )


def _make_peel_state(
    cells: Column, removed: Column, added: Column, is_done: Column
) -> Column:
    return F.struct(
        cells.alias("cells"),
        removed.alias("removed"),
        added.alias("added"),
        is_done.alias("over"),
    )


def _peel_once(state: Column, width: Column) -> Column:
    """Run one peeling round, extracting the digest from every pure cell."""

    def find_pure_digests(sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            index_matches = (
                _cell_index(cell["digests"], F.floor(cell["cell"] / width), width)
                == cell["cell"]
            )
            return (
                (cell["count"] == sign)
                & (_checksum(cell["digests"]) == cell["checks"])
                & index_matches
            )

        return F.array_distinct(F.filter(state["cells"], is_pure)["digests"])

    def peel_digests(digests: Column) -> Column:
        cells = _sum_by_cell(
            F.concat(
                state["cells"],
                _build_cell_entries(digests[0], -1, width),
                _build_cell_entries(digests[1], 1, width),
            )
        )
        removed = F.concat(state["removed"], digests[0])
        added = F.concat(state["added"], digests[1])
        final_state = _make_peel_state(
            state["cells"], state["removed"], state["added"], F.lit(True)
        )
        return F.when(F.size(F.flatten(digests)) == 0, final_state).otherwise(
            _make_peel_state(cells, removed, added, F.lit(False))
        )

    return let(F.array(find_pure_digests(1), find_pure_digests(-1)), peel_digests)
