"""The encoder against the library that defines the ids, and the round trip back to the text."""

import hashlib
import random

from tokenizers import Tokenizer

from carepulse.llm import byte_bpe

ODD = ["", " ", "it's  a\n\ttest ", "é漢😀", "a<|endoftext|>b", "'sts 'S", "x" * 2000, "thequickbrown" * 90, "=-" * 500, "12ab٣²", "\x00\x1c\x85\u3000z"]


def test_ids_are_the_librarys():
    bpe, library = byte_bpe.encoder(open(byte_bpe.default_tokenizer()).read()), Tokenizer.from_file(byte_bpe.default_tokenizer())
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choice("ab 's'tre\n\té1²<|endoftext|>　漢-") for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text in texts:
        ids = bpe.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)
        assert bpe.decode(ids) == text


def test_words_are_cut_only_where_no_token_can_cross():
    bpe = byte_bpe.encoder(open(byte_bpe.default_tokenizer()).read())
    word = "überéa1x".encode()
    assert b"".join(bpe.fragments(word)) == word
    assert len(bpe.fragments(word)) > 1
    assert all(bpe.fragments(token) == [token] for token in list(bpe.tokens.values())[:5000] if token)


def test_documents(spark):
    rows = list(enumerate(ODD)) + [(None, None), (1, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids")
    out = byte_bpe.encode_and_decode(docs, byte_bpe.default_tokenizer())
    assert sorted(((r.doc_id, r.decoded) for r in out.collect()), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)
    assert byte_bpe.encode_and_decode(docs.limit(0), byte_bpe.default_tokenizer()).count() == 0


def test_digests(spark, tmp_path):
    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r[1:] for r in byte_bpe.token_digests(spark, str(tmp_path)).collect()}
    ids = Tokenizer.from_file(byte_bpe.default_tokenizer()).encode("two words").ids
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (2, sha(",".join(map(str, ids))), sha("two words")), 2: (0, sha(""), sha(""))}
