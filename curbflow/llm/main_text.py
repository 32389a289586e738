"""Main-text extraction with boosted trees over the elements of a page.

Trees judge each block element by its subtree's text density, links, attribute words, depth and
siblings. The decisions are then made for the whole page at once: on the way from the page to a
text, an article may begin once and a part to leave out may begin once inside it. So no text is
kept below a part that was left out, whatever the trees say of it alone.

The trees are fitted on pages composed from texts of a bounded sample of the given pages, in layouts
whose main part is known.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.boosted_trees import BoostedTrees
from curbflow.llm.common import map_rows, read_table, text_slices
from curbflow.llm.page_dom import Node, node_features, read_page

SAMPLED_PAGES, LONGEST = 200, 50_000
COMPOSED_PAGES, UNWRAPPED = 1000, 0.5
SWITCH_COST = 1.0

MAIN_PARTS = ["<article>", "<article class='post'>", "<main>", "<div class='article-body'>", "<div id='content'>", "<section class='story'>", "<div class='entry-content'>", "<div class='post-text'>", "<div>"]
LINK_PARTS = ["<nav>", "<div class='menu'>", "<ul class='breadcrumbs'>", "<div class='related'>", "<aside class='sidebar'>", "<div class='pagination'>", "<div class='widget'>", "<header>", "<div class='social-share'>"]
TEXT_PARTS = ["<footer>", "<div class='footer'>", "<div class='ad'>", "<div class='advert'>", "<aside>", "<div class='cookie-notice'>", "<div class='sponsored'>", "<div class='alert'>", "<div class='sidebar'>", "<header class='top'>", "<div class='newsletter'>"]
COMMENT_PARTS = ["<section class='comments'>", "<div id='comments'>", "<ol class='comment-list'>", "<div class='discussion'>"]
FORM_PARTS = ["<form>", "<form class='search'>", "<div class='login'>", "<div class='subscribe'>"]


def _close(part: str) -> str:
    return f"</{part[1:].split()[0].rstrip('>')}>"


def compose_page(texts: list[str], choose: random.Random) -> str:
    """A made-up page around given texts. Its main part stands in an element that starts with <x-main>,
    parts to leave out inside it start with <x-other>."""
    take = lambda low, high: " ".join(" ".join(choose.choice(texts).split()[:choose.randint(low, high)]) for _ in range(1 + (high > 60)))

    def other(inside: bool) -> str:
        kind = choose.choice([LINK_PARTS, LINK_PARTS, TEXT_PARTS, TEXT_PARTS, COMMENT_PARTS, FORM_PARTS])
        part = choose.choice(kind)
        if kind is LINK_PARTS:
            content = "<ul>" + "".join(f"<li><a href='#'>{take(1, 4)}</a></li>" for _ in range(choose.randint(2, 9))) + "</ul>"
        elif kind is COMMENT_PARTS:
            content = "".join(choose.choice(["<div><p>{}</p></div>", "<div class='comment'>{}</div>", "<li>{}</li>", "<article class='comment'><p>{}</p></article>"]).format(take(3, 60)) for _ in range(choose.randint(1, 5)))
        elif kind is FORM_PARTS:
            content = f"<label>{take(1, 3)}</label><input><button>{take(1, 2)}</button>"
        else:
            content = choose.choice(["{}", "<p>{}</p>", "&copy; {}", "<p>{}</p><p>{}</p>"]).replace("{}", take(2, 40))
        return f"{part}{'<x-other>' if inside else ''}{content}{_close(part)}"

    blocks = [f"<h1>{take(2, 9)}</h1>"] if choose.random() < 0.8 else []
    for _ in range(choose.randint(1, 9)):
        blocks.append(choose.choice(["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<p><b>{}<br>"]).replace("{}", take(1, choose.choice([5, 40, 120]))))
    if choose.random() < UNWRAPPED:
        # Short and hand-written pages often hold their text directly, some without any element.
        if choose.random() < 0.2:
            blocks = [take(3, 60)]
        return "".join([choose.choice(["", "", "", "<div>"]) + "<x-main>", *[other(True) for _ in range(choose.choice([0, 0, 1, 3]))], *blocks[:choose.choice([1, 1, 2, 2, 3, 12])], *[other(True) for _ in range(choose.choice([0, 0, 1, 2]))]])
    for _ in range(choose.choice([0, 0, 1, 2])):
        blocks.insert(choose.randint(0, len(blocks)), other(True))
    part = choose.choice(MAIN_PARTS)
    article = f"{part}<x-main>{''.join(blocks)}{_close(part)}"
    if choose.random() < 0.4:
        wrap = choose.choice(["<div class='wrapper'>", "<div id='page'>", "<div>", "<main>"])
        article = f"{wrap}{other(False) if choose.random() < 0.4 else ''}{article}{other(False) if choose.random() < 0.4 else ''}{_close(wrap)}"
    return "".join(["<html><body>", *[other(False) for _ in range(choose.randint(0, 4))], article, *[other(False) for _ in range(choose.randint(0, 4))], "</body></html>"])


def _labels(nodes: list[Node]) -> list[int]:
    """Which elements of a composed page belong to its main part; takes the marks out of the page."""
    mark = [0] * len(nodes)
    for node in nodes[1:]:
        if node.tag in ("x-main", "x-other"):
            mark[node.parent] = 1 if node.tag == "x-main" else 2
    state = [mark[0], *[0] * (len(nodes) - 1)]
    for i, node in enumerate(nodes[1:], 1):
        state[i] = max(state[node.parent], mark[i])
    return [int(s == 1) for s in state]


def _without_marks(nodes: list[Node]) -> tuple[list[Node], list[int]]:
    """The page as it would be without its marks, and the labels of its elements."""
    labels = _labels(nodes)
    kept, new = [], {}
    for i, node in enumerate(nodes):
        if node.tag.startswith("x-"):
            new[i] = new[node.parent]
            kept[new[i]].texts += node.texts
            kept[new[i]].children += node.children - 1
            continue
        new[i] = len(kept)
        if i:
            node.depth = kept[new[node.parent]].depth + 1
            node.parent = new[node.parent]
        kept.append(node)
    return kept, [labels[i] for i, node in enumerate(nodes) if not node.tag.startswith("x-")]


def learn_elements(pages: DataFrame, seed: int = 1) -> BoostedTrees:
    """Fit the trees on pages composed from the texts of up to SAMPLED_PAGES pages, of which LONGEST characters are read."""
    start = F.substring("html", 1, LONGEST).alias("html")
    sample = pages.where("html <> ''").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLED_PAGES).select(start).collect()
    texts = [text for row in sample for node in read_page(row["html"]) for _, text, _ in node.texts if len(text) > 20] or ["No text, yet."]
    choose = random.Random(seed)
    features, labels = [], []
    for _ in range(COMPOSED_PAGES):
        nodes, known = _without_marks(read_page(compose_page(texts, choose)))
        features += node_features(nodes)
        labels += known
    return BoostedTrees(np.array(features), np.array(labels))


def kept_elements(nodes: list[Node], odds: list[float]) -> list[bool]:
    """The likeliest choice of elements in which, going down, an article begins and ends at most once.

    Each element counts by its log odds; beginning or ending an article has a cost.
    """
    before, inside, after = ([0.0] * len(nodes) for _ in range(3))
    for i in range(len(nodes) - 1, -1, -1):
        value = max(-6.0, min(6.0, odds[i])) if not nodes[i].hidden else -20.0
        before[i] -= value
        inside[i] += value
        after[i] -= value
        if i:
            up = nodes[i].parent
            before[up] += max(before[i], inside[i] - SWITCH_COST)
            inside[up] += max(inside[i], after[i] - SWITCH_COST)
            after[up] += after[i]
    state = [0] * len(nodes)
    state[0] = int(inside[0] - SWITCH_COST > before[0])
    for i, node in enumerate(nodes[1:], 1):
        above = state[node.parent]
        state[i] = 2 if above == 2 else 1 + (after[i] - SWITCH_COST > inside[i]) if above else int(inside[i] - SWITCH_COST > before[i])
    return [s == 1 for s in state]


def is_undivided(nodes: list[Node]) -> bool:
    """Whether nothing on a page is a link, hidden or named as a part to leave out, so that all of it is running text."""
    return not any(node.hidden or any(node.groups[1:]) or any(linked for _, _, linked in node.texts) for node in nodes)


def extract(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, parted by an empty line."""
    read = [read_page(html) for html in pages]
    odds = trees.logits(np.array([row for nodes in read for row in node_features(nodes)])).tolist() if read else []
    texts, at = [], 0
    for nodes in read:
        keep = [True] * len(nodes) if is_undivided(nodes) else kept_elements(nodes, odds[at:at + len(nodes)])
        at += len(nodes)
        texts.append("\n\n".join(text for _, text in sorted((place, text) for node, k in zip(nodes, keep, strict=True) if k for place, text, _ in node.texts)))
    return texts


def main_texts(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """page_id, url, main text and its number of characters. A null html counts as empty and has an empty text."""

    def run(batch: pa.RecordBatch):
        html = [h or "" for h in batch.column("html").to_pylist()]
        for part in text_slices(html):
            texts = extract(html[part], trees)
            yield {"page_id": batch.column("page_id").to_pylist()[part], "url": batch.column("url").to_pylist()[part], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_rows(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return main_texts(pages, learn_elements(pages))
