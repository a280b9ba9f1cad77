import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    collect_in_corpus_order,
    generate_text,
)
from tests.support import collect_sorted
from tillbook.llm import tokenizing
from tillbook.llm.packing import pack_sequences, sequence_pieces
from tillbook.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlock,
    decode_block,
    encode_block,
)
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import Encoder, get_tokenizer_path

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_text(n, n * 7 % 300)) for n in range(150)),
]


def make_encoder(name=WORD_LEVEL):
    return Encoder(get_tokenizer_path(name), 2)


@pytest.fixture(scope="module")
def word_level():
    return make_encoder(), Tokenizer.from_file(get_tokenizer_path(WORD_LEVEL))


def reference_token_ids(texts, name=WORD_LEVEL):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_ids_match_reference_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_BITS", 6)
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 500)
    texts = [(text or "")[:5000] for _, text in ROWS]
    encoder = make_encoder(name)
    assert [
        encoder.encode([text.encode()])[0].tolist() for text in texts
    ] == reference_token_ids(texts, name)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from("aZ's.,! \n") | st.characters(max_codepoint=0x3FF),
            max_size=20,
        ),
        max_size=4,
    )
)
def test_ids_match_reference_tokenizer_for_arbitrary_text(word_level, texts):
    encoder, reference_tokenizer = word_level
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    ids, lengths = encoder.encode([text.encode() for text in texts])
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("token", ["new york", "ork"])
def test_added_tokens_match_across_and_inside_words(tmp_path, token):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_LEVEL))
    reference_tokenizer.add_tokens([token])
    reference_tokenizer.save(str(tmp_path / "extended.json"))
    ids, _ = Encoder(str(tmp_path / "extended.json"), 2).encode([b"in new york."])
    assert reference_tokenizer.token_to_id(token) in ids


@pytest.mark.parametrize("length", [64, 4096])
def test_packing_matches_concatenate_and_chunk(spark, as_if_large, length):
    docs = documents(spark, ROWS)
    doc_ids, texts = zip(*collect_in_corpus_order(docs))
    stream, expected_pieces = [], []
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        start = 0
        while start < len(ids):
            chunk = ids[start : start + length - len(stream) % length]
            position = divmod(len(stream), length)
            expected_pieces.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    zlib.crc32(ids_to_bytes(chunk)),
                    len(ids),
                    *position,
                )
            )
            stream += chunk
            start += len(chunk)

    sequences_df = pack_sequences(docs, make_encoder(), length, pad_id=258)
    assert collect_sorted(sequence_pieces(sequences_df).drop("ids")) == sorted_tuples(
        expected_pieces
    )
    packed_bytes = b"".join(
        row.ids for row in sorted(sequences_df.select("sequence_id", "ids").collect())
    )
    assert packed_bytes == ids_to_bytes(stream + [258] * (-len(stream) % length))


@pytest.mark.parametrize(
    ("empty_texts", "sizes"), [(0, []), (8, [8]), (11, [8, 8]), (12, [8, 4])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, empty_texts, sizes):
    sequences_df = pack_sequences(
        documents(spark, [(n, "") for n in range(empty_texts)]), make_encoder(), 8
    )
    assert [len(row.ids) // 4 for row in sorted(sequences_df.collect())] == sizes


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, MAX_VOCABULARY - 1), max_size=40),
    st.integers(1, 60),
)
def test_blocks_round_trip(ids, repeats):
    assert (
        decode_block(encode_block(np.array(ids * repeats, np.uint32))).tolist()
        == ids * repeats
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    noise = rng.integers(0, 4096, 300_000)
    context_pairs = rng.integers(0, 16, (100_000, 2))
    order1_ids = np.column_stack([noise[:150_000], noise[:150_000] + 4096]).ravel()
    order2_ids = np.column_stack(
        [
            context_pairs[:, 0],
            context_pairs[:, 1] + 16,
            32 + 16 * context_pairs[:, 0] + context_pairs[:, 1],
        ]
    ).ravel()
    for ids, max_bits_per_token in (
        (noise, 12.5),
        (noise % 8 * 500, 3.5),
        (order1_ids, 7.5),
        (order2_ids, 4.3),
    ):
        block = encode_block(ids)
        assert 8 * len(block) / len(ids) < max_bits_per_token
        assert np.array_equal(decode_block(block), ids)


def test_rejects_corrupt_blocks():
    block = encode_block(np.arange(2000))
    for corrupt_block in (
        b"",
        block[:-1],
        block[:50] + bytes([block[50] ^ 1]) + block[51:],
    ):
        with pytest.raises(CorruptBlock):
            decode_block(corrupt_block)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_token_files_round_trip_in_order(spark, as_if_large, tmp_path, rows):
    docs = documents(spark, rows)
    ordered_rows = collect_in_corpus_order(docs)
    expected = []
    start = 0
    for (doc_id, _), ids in zip(
        ordered_rows, reference_token_ids([text for _, text in ordered_rows])
    ):
        expected.append((doc_id, start, len(ids), ids_to_bytes(ids)))
        start += len(ids)
    write_token_files(docs, make_encoder(), str(tmp_path), block_tokens=5000)
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == sorted_tuples(
        expected
    )


def test_token_files_reject_overwrite_and_corrupt_blocks(spark, tmp_path):
    docs = documents(spark, [(1, generate_text(1, 50))])
    write_token_files(docs, make_encoder(), str(tmp_path))
    with pytest.raises(AnalysisException):
        write_token_files(docs, make_encoder(), str(tmp_path))

    blocks = pq.read_table(tmp_path / "blocks")
    truncated_payload = pa.array([blocks["payload"][0].as_py()[:-9]])
    pq.write_table(
        blocks.drop_columns("payload").append_column("payload", truncated_payload),
        tmp_path / "blocks/more.parquet",
    )
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_token_files(spark, str(tmp_path)).collect()
