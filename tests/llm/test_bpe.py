import os
import random

from freightlens.llm.bpe import WordBpe, encode_documents, encoding_digests, tokenizer_spec
from tokenizers import Tokenizer

from tests.llm.rows import frame

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up to meet odd characters, cases and special strings.
ODD = ["", None, " ", "\n\n", "a", "A's it'LL I'd ''s", "<|endoftext|>", "x<|startoftext|>y <|endoftext", "aaaaaaaaaaaaaaaaaaaaaaaa", "é Ȩ́",
       "ΟΔΟΣ Σ", "İstanbul ẞ", "你好世界 123 4½", "\U0001f600\U0001f468‍\U0001f469 ok", "tab\there\x0b\x0c\r\x1c\x1d\x85\xa0 ​z",
       "!!!???...,,,''", "z" * 5000, "ab" * 3000 + "!", "\x00\x01 \x7f"]


def same_as_library(texts, bpe):
    tok = Tokenizer.from_file(PATH)
    tok.no_truncation()
    want = [e.ids for e in tok.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    ids = bpe.encode(texts)
    assert ids.to_pylist() == want
    assert bpe.decode(ids).to_pylist() == [tok.decode(i, skip_special_tokens=False) for i in want]


def test_odd_and_random_texts_encode_and_decode_as_in_the_library():
    bpe, rng = WordBpe(tokenizer_spec()), random.Random(3)
    same_as_library(ODD, bpe)
    letters = "aaabbeeinotthhrs'ABÉßñ0129 .,!-"
    same_as_library(["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(4000)], bpe)
    tokens = [t.replace("</w>", "") for t in bpe.tokens if t.isascii()]
    same_as_library(["".join(rng.choices(tokens, k=4)) for _ in range(8000)], bpe)


def test_whole_documents(spark, sf_dir):
    bpe = WordBpe(tokenizer_spec())
    texts = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    same_as_library(texts, bpe)
    assert encoding_digests(spark, sf_dir).count() == len(texts)


def test_columns_missing_texts_and_empty_table(spark):
    docs = frame(spark, ["Hello there", None, ""], [1, None, 1]).selectExpr("*", "'x' AS ids", "1 AS copy", "2 AS rest")
    got = encode_documents(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy", "rest", "ids"]
    assert sorted(len(r.ids) for r in got.collect()) == [0, 0, 2]
    assert encode_documents(docs.limit(0)).count() == 0
