"""Token ids, packing and shards against the tokenizer library and exact round trips."""

from __future__ import annotations

import random
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from timeweave.llm.grammar import expand, read_documents, read_token_shards, replace_pairs, write_token_shards
from timeweave.llm.packing import pack
from timeweave.llm.sentencepiece import SPACE, border_states, combine, decode, encode, lattice, trace_back, transfer
from timeweave.llm.tokens import WordEncoder


def library_ids(path, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize(("file", "spaces"), [("byte_bpe_50k.tiktoken", "joined"), ("word_bpe_49k.json", "dropped")])
def test_ids_equal_those_of_whole_texts(vocabulary, file, spaces):
    rng = random.Random(1)
    parts = ["a", "The", " ", "  ", "\n", "\t", "'s", "12", ".", ",", "é", "ÀÉ", "漢", "😀", "́", "<|endoftext|>"]
    texts = [None, "", " ", "a  ", " \n b"] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(800)]
    ids, counts = WordEncoder(vocabulary(file), spaces).encode(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == library_ids(vocabulary(file.replace("tiktoken", "json")), texts)


def test_latin_text_never_reaches_the_slower_library(vocabulary, monkeypatch):
    from timeweave.llm import tokens

    texts = ["It's 1,234.50 (or so)!!", "TITLE.\nÉtés d'où", "x", "", "漢字 and more", "we'll\tsee <b>"]  # made up
    want, seen = library_ids(vocabulary("word_bpe_49k.json"), texts), []
    flat = tokens._flat
    monkeypatch.setattr(tokens, "_flat", lambda ids: seen.extend(ids) or flat(ids))
    ids, counts = tokens.plain_encoder(vocabulary("word_bpe_49k.json"))(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert seen == [want[4]]


@pytest.mark.parametrize(("file", "spaces", "token"), [("byte_bpe_50k.tiktoken", "joined", 50256), ("word_bpe_49k.json", "dropped", 49407)])
def test_special_tokens_in_texts_keep_their_ids(vocabulary, file, spaces, token):
    texts = ["one  <|endoftext|>  two", "<|endoftext|>", "a<|endoftext|><|endoftext|>b", "plain words"]  # made up
    ids, counts = WordEncoder(vocabulary(file), spaces).encode(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == library_ids(vocabulary(file.replace("tiktoken", "json")), texts)
    assert [part.count(token) for part in found] == [1, 1, 2, 0]


def test_packing_places_every_id_once_without_padding(odd_documents, vocabulary):
    rows = pack(odd_documents, vocabulary("byte_bpe_50k.tiktoken"), window=256).collect()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    want = dict(zip(texts, library_ids(vocabulary("byte_bpe_50k.json"), texts.values()), strict=True))
    for doc, ids in want.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == np.array([*ids, 1], "<u4").tobytes()
        assert {r.doc_tokens for r in pieces} == {len(ids) + 1}
    for window in {r.sequence_id for r in rows}:
        pieces = sorted((r.offset, r.length) for r in rows if r.sequence_id == window)
        ends = np.cumsum([length for _, length in pieces])
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_pairs_expand_to_the_same_ids():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 6, 40_000).astype(np.uint32)
    ends = np.array([0, 0, 1, 500, 40_000])
    symbols, symbol_ends, rules, lengths = replace_pairs(ids, ends, 100)
    assert len(symbols) < len(ids) / 2
    assert (expand(symbols, rules, lengths, 100) == ids).all()
    assert (expand(symbols[symbol_ends[2] : symbol_ends[3]], rules, lengths, 100) == ids[1:500]).all()


def test_shards_return_documents_in_order(spark, odd_documents, vocabulary, tmp_path):
    path = str(tmp_path / uuid.uuid4().hex)
    write_token_shards(odd_documents, path, vocabulary("word_bpe_49k.json"), shard_tokens=300)
    texts = [r.text for r in odd_documents.orderBy("doc_id").collect()]
    want = [[*ids, 2] for ids in library_ids(vocabulary("word_bpe_49k.json"), texts)]
    found = read_token_shards(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == want
    assert [r.start for r in found] == [0, *np.cumsum([len(w) for w in want])[:-1]]
    shard = next(r.asDict() for r in spark.read.parquet(path).collect() if len(r.doc_ids) > 8)
    docs, _, counts, ids = read_documents(shard, np.array([1]))
    assert ids.tolist() == want[docs[0]] and counts.tolist() == [len(want[docs[0]])]


def test_no_documents(spark, vocabulary, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_shards(none, str(tmp_path / "none"), vocabulary("word_bpe_49k.json"))
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0
    assert pack(none, vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_chunks_of_any_size_give_the_library_ids(vocabulary):
    pieces, rng = lattice(vocabulary("piece_bpe_32k.model")), random.Random(5)
    for _ in range(80):
        text = "".join(rng.choices(["a", "the", "ing", " ", "  ", "\n", "é", "漢", "er", "1", "ss"], k=60))
        marked, size = SPACE + text.replace(" ", SPACE), rng.choice([17, 30, 90])
        cuts = [*range(0, len(marked), size), len(marked)]
        spans = list(zip(cuts, cuts[1:], strict=False))
        states = border_states([transfer(pieces, marked, *s) for s in spans])
        found = [i for k, s in enumerate(spans) for i in trace_back(pieces, marked, *s, states[k], states[k + 1])]
        assert found == pieces.model.encode(text)


def test_matrices_combine_in_any_order():
    rng = np.random.default_rng(2)
    a, b, c = (np.where(rng.random(s) < 0.4, 0.0, -np.inf) for s in ((3, 4), (4, 5), (5, 2)))
    assert (combine(combine(a, b), c) == combine(a, combine(b, c))).all()


def test_sentencepiece_round_trip(odd_documents, vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    found = decode(encode(odd_documents, model, chunk_chars=700), model).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert {r.doc_id: r.text for r in found} == texts and len(found) == len(texts)
    assert all(r.ids == lattice(model).model.encode(texts[r.doc_id]) for r in found)


def test_columns_of_other_names_do_not_matter(odd_documents, vocabulary):
    more = odd_documents.withColumn("ids", F.lit(1)).withColumn("start", F.lit("x"))
    assert pack(more, vocabulary("byte_bpe_50k.tiktoken")).count() >= more.count()
