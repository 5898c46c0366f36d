import os
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reviewlens.llm import packed_tokens, piece_bpe, token_counts, word_cache
from reviewlens.llm.packed_tokens import pack, unpack

TEXTS = st.text(st.sampled_from(" \n\t'sab1É日🙂\x1c\x85　!<|>"), max_size=40)


def library(tokenizer_dir, name):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, name))


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return piece_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tools(tokenizer_dir, ranks):
    """Encoders of this library beside those of the tokenizer libraries."""
    pairs = []
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = library(tokenizer_dir, name)
        cache = word_cache.WordCache(
            lambda words, t=tokenizer: word_cache.encode_joined(t, words), b"".join
        )
        pairs.append((
            lambda text, c=cache: np.frombuffer(c(text), np.uint32).tolist(),
            lambda text, t=tokenizer: t.encode(text, add_special_tokens=False).ids,
        ))
    own = piece_bpe.text_encoder(ranks)
    other = tiktoken.Encoding(
        "own", pat_str=piece_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={}
    )
    pairs.append((lambda text: own(text).tolist(), other.encode_ordinary))
    return SimpleNamespace(pairs=pairs)


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_cached_words_give_the_libraries_ids(tools, text):
    for own, other in tools.pairs:
        assert own(text) == other(text)


def test_a_full_cache_is_emptied_without_changing_results(tokenizer_dir):
    tokenizer = library(tokenizer_dir, "byte_bpe_50k.json")
    count = word_cache.WordCache(lambda words: [len(ids) // 4 for ids in word_cache.encode_joined(tokenizer, words)], sum, 500)
    for text in ("a b c d e", "f g h b", "a b c i"):
        assert count(text) == len(tokenizer.encode(text))


@settings(max_examples=100, deadline=None)
@given(bits=st.integers(1, 32), ids=st.lists(st.integers(0, 2**32 - 1), max_size=70), cut=st.tuples(st.integers(0, 70), st.integers(0, 70)))
def test_packing_is_an_exact_round_trip(bits, ids, cut):
    ids = np.array(ids, np.uint32) & np.uint32(2**bits - 1)
    packed = pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    a, b = sorted(min(c, len(ids)) for c in cut)
    assert unpack(packed, bits, a, b).tolist() == ids[a:b].tolist()


def test_packed_documents_read_back(spark, odd_docs, no_docs, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer, expected, start = library(tokenizer_dir, "word_bpe_49k.json"), [], 0
    for row in sorted(odd_docs.collect()):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        expected.append((row.doc_id, start, len(ids), ids))
        start += len(ids)
    packed_tokens.write_packed(odd_docs, str(tmp_path / "some"), path, 2)
    got = sorted(packed_tokens.read_packed(spark, str(tmp_path / "some")).collect())
    assert [(r.doc_id, r.start, r.n_tokens, r.ids) for r in got] == expected
    digests = sorted(packed_tokens.packed_summary(spark, str(tmp_path / "some")).collect())
    assert [r.ids_crc32 for r in digests] == [zlib.crc32(np.array(e[3], "<u4").tobytes()) for e in expected]
    packed_tokens.write_packed(no_docs, str(tmp_path / "none"), path, 2)
    assert packed_tokens.packed_summary(spark, str(tmp_path / "none")).collect() == []


def test_token_counts(odd_docs, no_docs, tokenizer_dir):
    tokenizer = library(tokenizer_dir, "byte_bpe_50k.json")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    got = token_counts.count_tokens(odd_docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {
        r.doc_id: len(tokenizer.encode(r.text or "")) for r in odd_docs.collect()
    }
    assert token_counts.count_tokens(no_docs, path).collect() == []


def test_every_vocabulary_entry_is_one_piece(ranks):
    encode = piece_bpe.text_encoder(ranks, r"(?s).+")
    words = [t.decode() for t in ranks[:5_000] if t.isascii() and not t.startswith(b" ")]
    assert all([ranks[i] for i in encode(w)] == [w.encode()] for w in words if " " not in w)


def test_encode_and_decode_columns(odd_docs, no_docs, ranks):
    encoded = odd_docs.withColumn("ids", piece_bpe.bpe_encode(F.col("text"), ranks))
    got = encoded.select("text", "ids", piece_bpe.bpe_decode(F.col("ids"), ranks).alias("back")).collect()
    assert len(got) == odd_docs.count()
    assert all(bytes(r.back).decode() == (r.text or "") for r in got)
    assert no_docs.select(piece_bpe.bpe_encode(F.col("text"), ranks)).collect() == []


def test_encoded_corpus_holds_the_ids(spark, odd_docs, ranks):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = corpus_pipeline.encode(spark, odd_docs, "").collect()
    assert {r.doc_id: b"".join(ranks[i] for i in r.ids).decode() for r in got} == texts
    assert all(len(r.ids) == r.n_tokens for r in got)
