"""Texts with zero bytes, which must neither vanish from hashes nor make different words equal."""

import os
import random

from tollgate.llm import ngram_join, piece_transducer, token_counts, token_files

#: Made up: short words that differ by zero bytes only, in two tables that the same workers read one after the other.
FIRST = ["@A\0", "AA", "cat\0", "dat", "\0", "\0\0", "a\0b c", "a b\0c"]


def texts():
    rng = random.Random(2)
    return FIRST + ["".join(rng.choice("aAbB@ \0") for _ in range(rng.randrange(12))) for _ in range(3000)]


def test_tokens_equal_the_libraries(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    names = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
    word, byte, piece = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names)
    given = texts()
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string").coalesce(1)
    library = Tokenizer.from_file(word)
    counts = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, word).collect()}
    assert counts == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(given)}
    library = Tokenizer.from_file(byte)
    token_files.write_token_files(docs, byte, str(tmp_path / "t"))
    counts = {r.doc_id: r.n_tokens for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    assert counts == {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(given)}
    library = SentencePieceProcessor(model_file=piece)
    pieces = {r.doc_id: r.ids for r in piece_transducer.encode(docs, piece).collect()}
    assert pieces == {i: library.encode(t) for i, t in enumerate(given)}


def test_different_words_do_not_link(spark):
    docs = spark.createDataFrame(list(enumerate(FIRST)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()} == {i: i for i in range(len(FIRST))}
