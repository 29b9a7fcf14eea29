import os

from hypothesis import given, settings
from hypothesis import strategies as st

from shopmarts.llm.bpe import decode, encode, vocabulary_of
from tests.llm.helpers import documents, split_words


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_text_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "  \n", "Hello, World!", "aaaa aaaaa aaaaaaa", "it's I'LL 123 ½ ③", "<|endoftext|>x <|startoftext|>", "ΑΣ ß İ é　x\u0085y \x1c z\x1d"]
    texts += ["日本語 テスト!!!", "a\x00b \x7f", "z" * 50_000, "word " * 20_000, "''''s'tt ====== ......"]
    rows = [*enumerate(texts), (3, "Hello, World!")]
    got = decode(encode(documents(spark, rows), path(), slice_rows=4), path()).collect()
    whole = Tokenizer.from_file(path())
    assert len(got) == len(rows)
    for r in got:
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == whole.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_any_text_is_encoded_alike(text):
    from tokenizers import Tokenizer

    with open(path(), encoding="utf-8") as f:
        spec = f.read()
    chunks = split_words(text) or ["x"]
    ids, begin = vocabulary_of(spec).encode_chunks(chunks)
    whole = Tokenizer.from_str(spec)
    assert [ids[a:b].tolist() for a, b in zip(begin, begin[1:], strict=False)] == [whole.encode(c, add_special_tokens=False).ids for c in chunks]


def test_empty_tables_and_unknown_ids(spark):
    assert encode(documents(spark, []), path()).count() == 0
    odd = spark.createDataFrame([(1, None, "x"), (2, [], "y"), (3, [10**8, -1], "z")], "doc_id long, ids array<int>, decoded string")
    assert [r.decoded for r in decode(odd, path()).collect()] == ["", "", ""]
