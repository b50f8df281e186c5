"""Test cross-tokenizer alignment against a pure-Python reference implementation."""

import json
import re
from collections import Counter, defaultdict
from copy import copy
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clipledger.llm import queries, recipe, tokenizing
from clipledger.llm.alignment import align_tokens, count_links, add_link_support
from clipledger.llm.tokenizing import (
    ByteLevelTokenizer,
    JointEncoder,
    SentencePieceTokenizer,
)
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
    write_corpus,
)
from tests.rows import read_table_rows

A_FILE, B_FILE = map(recipe.tokenizer_file, recipe.ALIGNED_TOKENIZERS)
A = Tokenizer.from_file(A_FILE)
B = SentencePieceProcessor(model_file=B_FILE)
A.encode_special_tokens = True

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

EDGE_CASE_TEXTS = [
    "a block \N{LOWER ONE EIGHTH BLOCK} is read as a space",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "  two  spaces   and more " + " " * 40,
    " ",
    "wide\xa0 \xa0spaces　   x\x85 \n y it's 'll",
    "日本語 の 文章 ﬁ ①",
]


@cache
def _tokenizers() -> tuple[ByteLevelTokenizer, SentencePieceTokenizer]:
    return ByteLevelTokenizer(A_FILE), SentencePieceTokenizer(B_FILE)


@cache
def _decode_a_token(number: int) -> bytes:
    return bytes(CHAR_TO_BYTE[char] for char in A.id_to_token(number))


@cache
def _decode_b_token(number: int) -> bytes:
    piece = B.id_to_piece(number)
    is_byte = re.fullmatch("<0x..>", piece)
    return (
        bytes.fromhex(piece[3:5])
        if is_byte
        else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
    )


def _align_tokens(text: str | None) -> list[tuple[list[int], list[int], int]]:
    """Return (A token IDs, B token IDs, end byte offset) for each aligned group."""
    if not text:
        return []
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    b_ids = B.encode(text)
    a_bytes = list(map(_decode_a_token, a_ids))
    b_bytes = list(map(_decode_b_token, b_ids))
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_boundaries, b_boundaries = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (a_bytes, b_bytes)
    )
    shared_spans = pairwise(sorted(a_boundaries.keys() & b_boundaries.keys()))
    return [
        (
            a_ids[a_boundaries[start] : a_boundaries[end]],
            b_ids[b_boundaries[start] : b_boundaries[end]],
            end,
        )
        for start, end in shared_spans
    ]


def _format_groups(groups: list[tuple]) -> str:
    return ";".join(
        f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b, _ in groups
    )


def _brute_force_alignments(rows: list[dict]) -> list[tuple]:
    alignments = [
        (row["doc_id"], _align_tokens(row["text"])) for row in drop_null_ids(rows)
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in alignments for a, b, _ in groups)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    expected = []
    for doc_id, groups in alignments:
        links = [(a[-1], b[-1]) for a, b, _ in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        support = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        digest = sha256(_format_groups(groups).encode()).hexdigest() if groups else ""
        expected.append(
            (doc_id, *token_counts, len(groups), len(links), *support, digest)
        )
    return sorted(expected)


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    assert collect_sorted_tuples(
        queries.token_alignment(spark, sample_dir)
    ) == _brute_force_alignments(read_table_rows(sample_dir, "documents"))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_document(1, None)],
        make_edge_case_documents()
        + [make_document(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    ],
)
def test_query_matches_reference_on_edge_cases(spark, tmp_path, rows):
    result = queries.token_alignment(
        spark, write_corpus(tmp_path, rows, [], clashing=True)
    )
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]
    assert collect_sorted_tuples(result) == _brute_force_alignments(rows)


def _with_unused_ids(
    tokenizer: SentencePieceTokenizer, count: int
) -> SentencePieceTokenizer:
    padded = copy(tokenizer)
    padded.spellings = pa.concat_arrays(
        [tokenizer.spellings, pa.repeat(b"unused", count)]
    )
    return padded


@pytest.mark.parametrize("unused_ids, id_bits", [(0, 16), (40_000, 32)])
def test_all_output_columns_match_reference_groups(spark, unused_ids, id_bits):
    a, b = _tokenizers()
    texts = dict(enumerate([None, "", *EDGE_CASE_TEXTS]))
    documents = make_documents_df(
        spark, [make_document(*row) for row in texts.items()], clashing=True
    )
    for row in collect_dicts(
        align_tokens(documents, a, _with_unused_ids(b, unused_ids))
    ):
        expected = _align_tokens(texts.pop(row["doc_id"]))
        grouped_ids = (
            [
                row[f"{side}_ids"][start:end]
                for start, end in pairwise([0, *row[f"{side}_cuts"]])
            ]
            for side in "ab"
        )
        assert list(zip(*grouped_ids, row["ends"], strict=True)) == expected
        links = [divmod(link % 4**id_bits, 2**id_bits) for link in row["links"]]
        assert links == [(a_ids[-1], b_ids[-1]) for a_ids, b_ids, _ in expected]
        assert row["groups"] == _format_groups(expected)
    assert not texts


def test_linked_tokens_share_suffix_and_counts_apply_to_new_documents(spark):
    a = _tokenizers()[0]
    b = _with_unused_ids(_tokenizers()[1], 40_000)
    counts = count_links(
        align_tokens(
            make_documents_df(spark, [make_document(1, "the the tokenizers' 日本")]),
            a,
            b,
            ["links"],
        )
    )
    for row in collect_dicts(counts):
        shorter, longer = sorted(
            [a.spellings[row["a_id"]].as_py(), b.spellings[row["b_id"]].as_py()],
            key=len,
        )
        assert longer.endswith(shorter)
    new_alignments = align_tokens(
        make_documents_df(spark, [make_document(2, "the house")]), a, b, ["links"]
    )
    assert collect_sorted_tuples(
        add_link_support(new_alignments, counts), "n_links", "n_best", "count_sum"
    ) == [(2, 1, 2)]


def test_encoding_follows_merge_order_when_ids_differ_from_ranks(tmp_path):
    config = json.loads(A.to_str())
    vocabulary = config["model"]["vocab"]
    vocabulary["in"], vocabulary["ng"] = vocabulary["ng"], vocabulary["in"]
    (tmp_path / "swapped.json").write_text(json.dumps(config))
    texts = [" qingzing", " xinging"]
    reference = Tokenizer.from_str(json.dumps(config))
    assert ByteLevelTokenizer(tmp_path / "swapped.json").encode(texts) == [
        reference.encode(text).ids for text in texts
    ]


def test_latin_character_encoding_matches_hugging_face():
    texts = [
        f" a{char}{char} {char}1 .{char}'s\n{char}" for char in map(chr, range(0x300))
    ]
    assert _tokenizers()[0].encode(texts) == [A.encode(text).ids for text in texts]


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.text("   \n\t\x1c\xa0 　▁'sthe1.é日😀", max_size=25), min_size=1),
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(batches):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "REMEMBERED_BYTES", 400)
        encoder = JointEncoder(_tokenizers(), by_word=True)
        for texts in batches:
            for side, ids in enumerate(encoder.encode(pa.array(texts))):
                assert ids.tolist() == [
                    [
                        token_id
                        for group in _align_tokens(text)
                        for token_id in group[side]
                    ]
                    for text in texts
                ]
