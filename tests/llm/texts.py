"""Synthetic test documents. The languages, low-quality text and toxic words are all fictional."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratewright.llm.corpus import DOCUMENTS_SCHEMA
from ratewright.operators.small import create_small_df
from ratewright.sources.schemas import to_ddl

SYLLABLES = {
    "aa": "ka to mi ra su ne lo pi da wu".split(),
    "bb": "sch ein ung ber tz ach ö kei en pf".split(),
    "cc": "eau oi ré ment ç ou aux è tre ier".split(),
}
INSULTS = ["grubnik", "grubnak", "grubnol", "zorfle", "blatwit"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12 34 !!",
    "a\x00b\x1cc\x85d\xa0e f　g",
    "ÉCOLE İstanbul ΟΔΟΣ é J̌ ẞ µ it's I'LL don't",
    "\U0001f697\U0001f697 汉字，没有空格。ひらがな",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "line\r\nline\r\n\n \n \nline\n#*$%&|<>",
    "a" * 300,
    "la " * 40,
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    delimited_words = (
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    )
    return "".join(delimited_words).capitalize().strip()


def junk(seed, n_words: int, lang: str = "aa") -> str:
    words = prose(seed, n_words, lang).split()
    variant = random.Random(seed).randrange(3)
    return [
        " ".join(word + "###" for word in words),
        "!! ".join(words).upper(),
        " | ".join(words),
    ][variant]


def document(doc_id, text, lang="aa", source="web") -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_edge_case_documents() -> list[dict]:
    """Build documents with edge-case texts, a very long text, nulls in every column, and duplicate rows and IDs."""
    documents = [
        document(doc_id, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, prose("long", 60_000)])
    ]
    duplicate_doc = document(-(2**63), prose("twice", 40))
    null_id_doc = document(None, prose("no id", 40), None, None)
    same_id_docs = [
        document(2**63 - 1, prose(seed, 40), source="books")
        for seed in ("first", "second")
    ]
    return [
        *documents,
        duplicate_doc,
        duplicate_doc,
        null_id_doc,
        dict.fromkeys(DOCUMENTS_SCHEMA),
        *same_id_docs,
    ]


def make_documents_df(spark, documents: list[dict], *extra_columns: str):
    """Create a three-partition DataFrame, with extra columns to test for name collisions inside an operator."""
    df = create_small_df(spark, documents, to_ddl(DOCUMENTS_SCHEMA)).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def make_labelled_corpus(n_documents: int) -> tuple[list[dict], list[dict]]:
    """Build documents in three languages and labels for most. Every seventh is low quality, every ninth toxic."""
    documents, labels = [], []
    for doc_id in range(n_documents):
        rng = random.Random(doc_id)
        is_junk = doc_id % 7 == 0
        is_toxic = doc_id % 9 == 0
        lang = rng.choice(list(SYLLABLES))
        words = (junk if is_junk else prose)(
            f"text {doc_id}", rng.randint(20, 150), lang
        ).split(" ")
        for insult in rng.sample(INSULTS, 3 if is_toxic else 0):
            words.insert(rng.randrange(len(words)), insult)
        documents.append(
            document(
                doc_id,
                " ".join(words),
                lang,
                "web" if doc_id % 4 else f"site{doc_id % 3}",
            )
        )
        labels += [
            {"doc_id": doc_id, "quality": int(not is_junk), "toxic": int(is_toxic)}
        ] * (doc_id % 11 > 1)
    return documents, labels


def write_corpus(output_dir, documents: list[dict], labels: list[dict]) -> str:
    arrow_types = {
        name: pa.int64() if dtype == "bigint" else pa.string()
        for name, dtype in DOCUMENTS_SCHEMA.items()
    }
    pq.write_table(
        pa.Table.from_pylist(documents, pa.schema(arrow_types)),
        Path(output_dir) / "documents.parquet",
    )
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(labels, label_schema), Path(output_dir) / "labels.parquet"
    )
    return str(output_dir)
