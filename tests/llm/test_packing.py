import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginmill.llm.packing import OpenBins, assemble_sequences, pack_documents
from marginmill.llm.queries import build_packed_pieces
from marginmill.llm.tokenizing import Encoder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "\u2003",
    "\u3000",
    "'s",
    "'",
    "<|endoftext|>",
    "<",
    "é",
    "7",
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, vocabulary):
    tokenizer_json = vocabulary.with_name(request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


any_text = st.lists(
    st.sampled_from(TEXT_FRAGMENTS)
    | st.text(st.characters(max_codepoint=0x52F), max_size=6)
    | st.text(max_size=3),
    max_size=30,
).map("".join)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(any_text, min_size=1, max_size=4))
@example(texts=["\n\n", "word"])
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["left out", *texts], pa.large_string())[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_packing_uses_best_fit_and_closes_fullest_bin(limit):
    rng, bins, open_capacities, used_by_bin = (
        random.Random(limit),
        OpenBins(40, limit),
        [],
        defaultdict(int),
    )
    for length in rng.choices(range(1, 41), k=3000):
        if candidates := [
            capacity for capacity in open_capacities if capacity >= length
        ]:
            open_capacities.remove(min(candidates))
        capacity = min(candidates, default=40)
        if capacity > length:
            open_capacities = [
                *sorted(open_capacities)[len(open_capacities) == limit :],
                capacity - length,
            ]
        bin_id, offset = bins.place(length)
        assert offset == 40 - capacity == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


def test_pieces_reconstruct_documents_and_fill_sequences(spark, vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    rng = random.Random(1)
    boundary_texts = [" a" * count for count in (1022, 1023, 1024, 2047)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        prose(0, 30_000),
        *[prose(n, rng.randrange(500)) for n in range(300)],
    ]
    pieces_df = build_packed_pieces(documents(spark, texts))
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(bytes)
    rows = pieces_df.collect()
    for row in sorted(rows, key=lambda row: row.piece):
        assert (row.start, row.length) == (
            len(tokens_by_doc[row.doc_id]),
            len(row.ids) // 4,
        )
        assert row.ids_crc32 == zlib.crc32(row.ids) and (
            row.piece == 0 or row.length == 1024
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in sorted(rows, key=lambda row: row.offset):
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids

    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert tokens_by_doc == dict(enumerate(expected))
    assert len(rows) == sum(-(-len(ids) // 1024) for ids in expected)
    assert max(map(len, sequences.values())) == 4096
    assert sum(map(len, expected)) / (1024 * len(sequences)) > 0.97
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    } == sequences


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None), *[(1, "a b", "aa", "web")] * 2]]
)
def test_handles_empty_input_nulls_duplicates_and_conflicting_columns(
    spark, vocabulary, rows
):
    pieces_df = pack_documents(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "ids", "length"),
        vocabulary,
        end_id=2,
    )
    expected = [(None, 1, 6), (1, 3, 0), (1, 3, 3)][: len(rows)]
    single_partition_df = pack_documents(
        table(spark, rows, DOCUMENTS_SCHEMA).coalesce(1), vocabulary, end_id=2
    )
    assert [
        (row.doc_id, row.length, row.offset) for row in single_partition_df.collect()
    ] == expected
    assert (pieces_df.columns, pieces_df.count()) == (
        single_partition_df.columns,
        len(rows),
    )
