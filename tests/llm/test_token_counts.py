import re
import string

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_tuples
from tests.support import collect_sorted
from tillbook.llm.token_counts import WordPieceAutomaton, count_tokens
from tillbook.llm.tokenizing import get_tokenizer_path
from tillbook.llm.words import split_words

WORD_PIECE_SETS = st.sets(st.text("abé", min_size=1, max_size=5), max_size=25)


def greedy_count(word, initial_pieces, continuation_pieces):
    count, pos, max_length = (
        0,
        0,
        max(map(len, initial_pieces | continuation_pieces), default=0),
    )
    while pos < len(word):
        match_lengths = [
            size
            for size in range(1, max_length + 1)
            if word[pos : pos + size]
            in (continuation_pieces if pos else initial_pieces)
        ]
        if not match_lengths:
            return 0
        count, pos = count + 1, pos + match_lengths[-1]
    return count


def piece_counts(automaton, words):
    spans = split_words([" ".join(words).encode()])
    return automaton.piece_counts(
        spans.data, spans.starts, spans.starts + spans.lengths
    ).tolist()


@given(
    WORD_PIECE_SETS,
    WORD_PIECE_SETS,
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=10),
    st.sampled_from([1, 20]),
)
def test_counts_match_greedy_longest_match(
    initial_pieces, continuation_pieces, words, repeats
):
    automaton = WordPieceAutomaton(
        map(str.encode, initial_pieces), map(str.encode, continuation_pieces)
    )
    assert (
        piece_counts(automaton, words * repeats)
        == [greedy_count(word, initial_pieces, continuation_pieces) for word in words]
        * repeats
    )


def test_wordpiece_file_counts_match_reference_tokenizer(tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    reference_tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}
    )
    words = ["abcdz", "abcdx", "abcdy", "abcd", "b", "a"]
    counts = piece_counts(
        WordPieceAutomaton.from_wordpiece_file(tmp_path / "vocab.txt"), words
    )
    assert (
        np.maximum(counts, 1).tolist()
        == [len(reference_tokenizer.tokenize(word)) for word in words]
        == [4, 1, 3, 1, 1, 1]
    )


def test_byte_level_vocabulary_has_no_unknown_words():
    automaton = WordPieceAutomaton.from_rank_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    assert piece_counts(automaton, ["the", "tokenization"]) == [1, 2]
    assert all(piece_counts(automaton, ["漢字", "😀", "\x00\x01"]))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_document_token_counts_match_brute_force(spark, rows):
    initial_pieces = {"ka", "lo", "lolo", "the", "vé", "O"}
    continuation_pieces = {"ka", "lo", "lomi", "mi", "ne", "vé", "zor", "ß", "t", "ra"}

    def compute_expected_counts(text):
        words = re.findall(rf"[^\x20\x09-\x0D{re.escape(string.punctuation)}]+", text)
        count_by_word = {
            word: greedy_count(word, initial_pieces, continuation_pieces)
            for word in set(words)
        }
        counts = [count_by_word[word] for word in words]
        return (
            len(words),
            sum(max(n, 1) for n in counts) + sum(c in string.punctuation for c in text),
            counts.count(0),
        )

    automaton = WordPieceAutomaton(
        map(str.encode, initial_pieces), map(str.encode, continuation_pieces)
    )
    expected = [(doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows]
    assert collect_sorted(
        count_tokens(documents(spark, rows), automaton)
    ) == sorted_tuples(expected)
