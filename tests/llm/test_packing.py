"""Tests that sequence packing matches a reference best-fit algorithm and preserves token IDs."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import make_dataframe, collect_records, values
from tickloom.llm import jobs
from tickloom.llm.corpus import resolve_tokenizer_path
from tickloom.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tickloom.llm.reports import PACKING_TOKENIZER, packing_report


def reference_best_fit(lengths, capacity):
    """Return each piece's best-fit offset, using a linear scan of all sequences."""
    loads, offsets = [], []
    for length in lengths:
        offset = max((load for load in loads if load + length <= capacity), default=0)
        if offset:
            loads.remove(offset)
        loads.append(offset + length)
        offsets.append(offset)
    return offsets


def reference_token_pieces(rows, tokenizer_file, capacity, dtype="<u2"):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), np.array(
                piece_ids, dtype
            ).tobytes()


def count_contiguous_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_finds_best_fit_sequence(capacity):
    lengths = random.Random(5).choices(range(1, capacity + 1), k=400)
    for ordering in (lengths, sorted(lengths, reverse=True)):
        sequences = OpenSequences(capacity)
        assert [sequences.place(n)[1] for n in ordering] == reference_best_fit(
            ordering, capacity
        )
    with pytest.raises(ValueError, match="tokens"):
        sequences.place(capacity + 1)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    rows = [
        *make_edge_case_rows(),
        (7, "It's ΟΔΟΣ  e ́ <|endoftext|>x\x1c y 12.5\n\nİ"),
    ]
    path = resolve_tokenizer_path(name)
    expected = list(reference_token_pieces(rows, path, 512))
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(documents(spark, rows)), path, 512
        ),
        2,
        512,
    )
    assert values(packed_df, "doc_id", "piece", "start", "length", "ids") == sort_rows(
        expected
    )
    count_contiguous_sequences(packed_df, 512)

    unpacked = Counter(
        (doc_id, row["ids"][2 * start : 2 * end])
        for row in collect_records(assemble_sequences(packed_df))
        for doc_id, (start, end) in zip(
            row["doc_ids"], pairwise([*row["offsets"], 512])
        )
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected)


def test_token_ids_match_reference_tokenizer_on_random_text(spark):
    rng = random.Random(13)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    characters = [*map(chr, range(0x600)), *"   \n.,'s" * 100]
    characters += ["\u2028", "\u3000", "한", "\u1100\u1161"]
    rows = [(n, "".join(rng.choices(characters, k=400))) for n in range(300)]
    pieces_df = tokenize_into_pieces(documents(spark, rows), path)
    assert values(pieces_df, *pieces_df.columns) == list(
        reference_token_pieces(rows, path, 4096)
    )


def test_sharding_adds_about_one_sequence_per_shard(spark):
    rng = random.Random(6)
    lengths = [min(256, 1 + int(rng.expovariate(1 / 50))) for _ in range(3_000)]
    pieces_df = make_dataframe(
        spark, "length long, offset string", [(n, "clashes") for n in lengths]
    )
    n_sequences = count_contiguous_sequences(pack_pieces(pieces_df, 4, 256), 256)
    assert n_sequences <= -(-sum(lengths) // 256) + 4


def test_downstream_transformations_do_not_change_placement(spark):
    packed_df = pack_pieces(
        make_dataframe(spark, "length long", [(n,) for n in (2, 5, 3, 9)]), 1, 10
    )
    assert values(packed_df.filter("length < 5"), "length", "offset") == [
        (2, 8),
        (3, 5),
    ]
    totals_df = packed_df.repartition(3).groupBy("sequence_id").sum("length")
    assert values(totals_df, *totals_df.columns) == [(0, 9), (1, 10)]


def test_empty_input_returns_no_sequences(spark):
    assert packing_report(documents(spark, [])).count() == 0


def test_job_matches_reference_best_fit(spark, small_market):
    table = pq.read_table(f"{small_market}/documents.parquet").to_pydict()
    rows = zip(table["doc_id"], table["text"])
    pieces = list(
        reference_token_pieces(
            rows, resolve_tokenizer_path(PACKING_TOKENIZER), 4096, "<u4"
        )
    )
    packed_df = jobs.packed_sequences(spark, small_market)
    expected = sorted((*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces)
    assert (
        values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    lengths = sorted((piece[3] for piece in pieces), reverse=True)
    assert count_contiguous_sequences(packed_df, 4096) == reference_best_fit(
        lengths, 4096
    ).count(0)
