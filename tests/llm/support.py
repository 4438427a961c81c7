"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba ke di mo lu ra se ti no vu pa ge zi fo hu".split()


def random_words(rng, count, syllables=SYLLABLES):
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, count, syllables=SYLLABLES):
    return " ".join(random_words(random.Random(seed), count, syllables))


def apply_random_edits(rng, words, n_edits):
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_words = random_words(rng, 1)
        words[index : index + 1] = rng.choice(
            [new_words, [], [words[index], *new_words]]
        )
    return words


def make_edge_case_documents():
    """Return rows with nulls, blanks, duplicate rows and ids, unusual characters and a very long text."""
    return [
        (-5, None),
        (-4, None),
        (-3, ""),
        (-2, ""),
        (-1, " \n\t\r\n"),
        (None, None),
        (None, prose("no id", 60)),
        (9001, prose("twice", 70)),
        (9001, prose("twice", 70)),
        (9001, prose("same id", 70)),
        (9002, "Ünïcode ÉCOLE 漢字かな \U0001f600 a\x00b nb sp\x0bvt\x1cfs ▁mark"),
        (2**62, "\n".join(prose(line, 400) for line in range(120))),
    ]


def make_documents_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def add_conflicting_columns(df, *names):
    """Add columns that collide with output and intermediate columns, or have unusual names or types."""
    default_names = (
        "row",
        "doc",
        "id",
        "label",
        "hash",
        "count",
        "rank",
        "key",
        "_",
        "_route",
        "a.b",
    )
    conflicting_columns = {name: F.lit("mine") for name in (*default_names, *names)}
    return df.withColumns(
        {**conflicting_columns, "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def find_connected_components(n_nodes, edges):
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def make_lines_with_common_prefix(count, max_words=150):
    """Return unrelated lines of at least 20 words that share a prefix of six long words."""
    prefix = "international telecommunications infrastructure modernisation programme announcement"
    return [f"{prefix} {prose(n, 14 + n % (max_words - 19))}" for n in range(count)]


def make_near_duplicates_with_common_suffix(count, n_copies):
    """Return lines sharing a four-word suffix, then copies edited to change every other 4-gram."""
    lines = [f"{prose(n, 12)} {prose('ending', 4)}".split() for n in range(count)]
    for line in lines[:n_copies]:
        lines.append(
            [
                f"{word}x" if index in (3, 7, 11) else word
                for index, word in enumerate(line)
            ]
        )
    return [" ".join(line) for line in lines]
