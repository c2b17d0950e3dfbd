"""Main text of web pages: a recurrent network labels every text block of a page.

A page is cut into leaf blocks, the runs of text between block-level tags.
Each block is described by the tags and class names on its path and by its
words, both hashed into short vectors.  A bidirectional LSTM reads the blocks
of a page forwards and backwards and labels each as main text or not, so a
block's neighbours count as much as its own tags.

The network is small and is trained where it is first used, on pages composed
by a fixed random generator: layouts with and without semantic tags, filled with
made-up words and with the usual phrases of notices and menus.

Defined results: a null or empty page, or one without main text, gives an empty
string; broken markup is read as far as it goes; text of a page never depends on
other pages; other columns are ignored.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bound_batches

PATH_SIZE, WORD_SIZE, NUMBERS = 128, 32, 4
INPUTS = PATH_SIZE + WORD_SIZE + NUMBERS
HIDDEN = 16
PAGES_AT_ONCE = 128

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)"
                   r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]++|<", re.S)
#: The same where no ``>`` follows, so that no tag can end.
REST = re.compile(r"<[!?].*|[^<]++|<|(?!)()()()", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN_TAGS = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
             "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font",
               "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
               "sub", "sup", "time", "tt", "u", "var"}
#: An opening tag of the first kind ends an open tag of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Path, text and share of linked text of every leaf block, in page order."""
    blocks: list[tuple[tuple[str, ...], str, float]] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            names = tuple(n for tag, own in path if tag not in INLINE_TAGS for n in own)
            blocks.append((names, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    at, last_end = 0, page.rfind(">")
    while found := (TOKEN if at <= last_end else REST).match(page, at):
        at = found.end()
        tag = found[2]
        if tag is None:
            if found[0][0] != "<" or found[0] == "<":
                parts.append(found[0])
                linked += len(found[0]) if in_link else 0
            continue
        tag = tag.lower()
        if tag in HIDDEN_TAGS:
            if not found[1] and not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            parts.append(" ")
            continue
        if tag == "a":
            in_link = not found[1]
        if tag in INLINE_TAGS:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close_block()
        if found[1]:
            if any(tag == open_tag for open_tag, _ in path):
                while path.pop()[0] != tag:
                    pass
        elif tag not in VOID_TAGS:
            if path and (path[-1][0] == "p" or path[-1][0] in ENDS.get(tag, ())):
                path.pop()
            own = [w for groups in NAMES.findall(found[3]) for w in
                   re.findall(r"[a-z]+", "".join(groups).lower())] if found[3] else []
            path.append((tag, (tag, *("." + w for w in own))))
    close_block()
    return blocks


@lru_cache(200_000)
def place(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def block_vectors(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row a block: hashed path, hashed words, and its length, links, digits and position."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        for name in path:
            rows[i, place(name, PATH_SIZE)] = 1
        words = text.lower().split()
        counts = np.bincount([place(w, WORD_SIZE) for w in words], minlength=WORD_SIZE)
        rows[i, PATH_SIZE:PATH_SIZE + WORD_SIZE] = counts / len(words) ** 0.5 / 4
        rows[i, -NUMBERS:] = (np.log1p(len(words)) / 5, linked, text.endswith((".", "!", "?")),
                              i / len(blocks))
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """A bidirectional LSTM with one output a block; rows are padded pages of equal length."""

    def __init__(self, seed: int):
        pick = np.random.Generator(np.random.PCG64(seed))
        draw = lambda *shape: pick.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.values = {f"{name}{d}": value for d in (0, 1) for name, value in (
            ("in", draw(INPUTS, 4 * HIDDEN) / 2), ("back", draw(HIDDEN, 4 * HIDDEN)),
            ("bias", np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)))}
        self.values |= {"out": draw(2 * HIDDEN, 1), "shift": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, real: np.ndarray, d: int, keep: list | None) -> np.ndarray:
        """States of one direction; padding leaves the state as it is."""
        given = x @ self.values[f"in{d}"] + self.values[f"bias{d}"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(x.shape[1])[::-1 if d else 1]:
            gates = given[:, t] + h @ self.values[f"back{d}"]
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, 1)
            g, on = np.tanh(gates[:, 3 * HIDDEN:]), real[:, t, None]
            new = f * c + i * g
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, new))
            h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
            states[:, t] = h
        return states

    def chances(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        """For each block, the chance that it is main text."""
        states = np.concatenate([self._read(x, real, d, None) for d in (0, 1)], 2)
        return _sigmoid(states @ self.values["out"] + self.values["shift"])[..., 0]

    def slopes(self, x: np.ndarray, real: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by backpropagation through the sequence."""
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self._read(x, real, d, kept[d]) for d in (0, 1)], 2)
        chance = _sigmoid(states @ self.values["out"] + self.values["shift"])[..., 0]
        error = ((chance - truth) * real / real.sum())[..., None].astype(np.float32)
        slopes = {"out": (states * error).sum((0, 1))[:, None], "shift": error.sum((0, 1))}
        for d in (0, 1):
            from_out = error * self.values["out"][d * HIDDEN:(d + 1) * HIDDEN, 0]
            by_gate = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            back = np.zeros_like(self.values[f"back{d}"])
            for t, h, c, i, f, o, g, new in reversed(kept[d]):
                on = real[:, t, None]
                dh = dh + from_out[:, t]
                top = np.tanh(new)
                dnew = dc + dh * o * (1 - top ** 2)
                gates = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f),
                                        dh * top * o * (1 - o), dnew * i * (1 - g ** 2)], 1) * on
                by_gate[:, t] = gates
                back += h.T @ gates
                dh = np.where(on, gates @ self.values[f"back{d}"].T, dh)
                dc = np.where(on, dnew * f, dc)
            slopes |= {f"in{d}": np.tensordot(x, by_gate, ((0, 1), (0, 1))), f"back{d}": back,
                       f"bias{d}": by_gate.sum((0, 1))}
        return slopes


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, rows))
    x = np.zeros((len(rows), longest, INPUTS), np.float32)
    real = np.zeros((len(rows), longest), bool)
    for i, r in enumerate(rows):
        x[i, :len(r)], real[i, :len(r)] = r, True
    return x, real


#: Usual phrases of page furniture in English, German, French and Spanish.
PHRASES = """home|about us|contact|privacy policy|terms of use|all rights reserved|copyright|log in|
sign up|subscribe to our newsletter|we use cookies|accept all|read more|related articles|share this|
advertisement|sponsored|leave a reply|comments|search|startseite|impressum|datenschutz|kontakt|
anmelden|wir verwenden cookies|mehr lesen|anzeige|kommentare|accueil|mentions légales|connexion|
nous utilisons des cookies|lire la suite|publicité|commentaires|inicio|aviso legal|contacto|
iniciar sesión|utilizamos cookies|leer más|publicidad|comentarios""".replace("\n", "").split("|")
#: Ways to mark up what is not main text: container, then the tag of each text in it.
FURNITURE = [
    ("nav", "li"), ("nav", "a"), ("header", "p"), ("header", "li"), ("footer", "p"), ("footer", ""),
    ("footer", "li"), ("aside", "p"), ("aside", "li"), ("aside", "h3"), ("form", "label"),
    ("form", "button"), ("form", "p"), ("form", "option"), *((f'div class="{name}"', tag)
    for names, tags in (
        ("menu nav navbar navigation breadcrumb breadcrumbs topbar", ("li", "")),
        ("header masthead site-header footer site-footer copyright", ("p", "li", "")),
        ("sidebar widget related recommended share social tags", ("li", "p", "h3")),
        ("ad ads advert advertisement banner sponsored promo", ("", "p")),
        ("cookie cookies consent notice alert popup modal newsletter subscribe", ("", "p", "button")),
        ("comments comment comment-list replies reply discussion", ("p", "li", "div", "h3")))
    for name in names.split() for tag in tags), ('section id="comments"', "p"),
    ('section id="comments"', "article"), ('ol class="comments"', "li"), ('ul class="menu"', "li")]
CONTAINERS = [("article",), ("main",), ("main", "article"), ('div class="content"',),
              ('div id="content"', "article"), ('div class="post"',), ('div class="entry-content"',),
              ('div class="article-body"',), ('section class="story"',), ('div role="main"',), ("div",)]


def made_up_page(pick: random.Random) -> list[tuple[str, bool]]:
    """Pieces of markup, each with whether its text is main text."""
    def words(n: int) -> str:
        made = ["".join(pick.choices("etaoinshrdluáéüßñç", k=pick.randint(1, 9))) for _ in range(n)]
        return " ".join(made).capitalize() + pick.choice([".", ".", ".", "", "!"])

    def furniture() -> list[tuple[str, bool]]:
        box, tag = pick.choice(FURNITURE)
        pieces = [(f"<{box}>", False)]
        for _ in range(pick.choice([1, 1, 2, 4, 7])):
            text = pick.choice(PHRASES) if pick.random() < 0.4 else words(pick.choice([1, 2, 8, 30]))
            text = f"<a href=x>{text}</a>" if tag in ("li", "a") and pick.random() < 0.8 else text
            pieces.append((f"<{tag}>{text}</{tag}>" if tag else f"{text} ", False))
        return [*pieces, (f"</{box.split()[0]}>", False)]

    boxes = pick.choice(CONTAINERS)
    page = [piece for _ in range(pick.randint(1 if boxes == ("div",) else 0, 4)) for piece in furniture()]
    page += [(f"<{box}>", False) for box in boxes]
    if pick.random() < 0.8:
        page.append((f"<h1>{words(pick.randint(1, 12))}</h1>", True))
    for _ in range(pick.choice([1, 2, 4, 8, 16, 30])):
        tag = pick.choice(["p"] * 12 + ["h2", "h3", "li", "blockquote", "pre", "td", "figcaption"])
        page.append((f"<{tag}>{words(pick.choice([1, 3, 10, 30, 80]))}</{tag}>", True))
        if pick.random() < 0.06:
            page += furniture()
    page += [(f"</{box.split()[0]}>", False) for box in reversed(boxes)]
    return page + [piece for _ in range(pick.randint(0, 4)) for piece in furniture()]


def labelled_page(pick: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and labels of a made-up page's blocks; a mark in the text carries the label."""
    page = "".join(re.sub(r">([^<>]+)<", r">\1~<", piece) if main else piece
                   for piece, main in made_up_page(pick))
    blocks = page_blocks(f"<html><body>{page}</body></html>")
    truth = np.array([text.endswith("~") for _, text, _ in blocks])
    return block_vectors([(p, text.rstrip("~"), k) for p, text, k in blocks]), truth


@lru_cache(1)
def trained_network(steps: int = 300, pages: int = 16, seed: int = 11) -> Network:
    """Train on ``steps`` batches of made-up pages with the Adam rule; the same every time."""
    network, pick = Network(seed), random.Random(seed)
    means = {k: np.zeros_like(v) for k, v in network.values.items()}
    squares = {k: np.zeros_like(v) for k, v in network.values.items()}
    for step in range(1, steps + 1):
        rows, labels = zip(*(labelled_page(pick) for _ in range(pages)), strict=True)
        x, real = padded(list(rows))
        truth = np.zeros(real.shape, np.float32)
        for i, row in enumerate(labels):
            truth[i, :len(row)] = row
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in network.slopes(x, real, truth).items():
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
            network.values[k] -= rate * (means[k] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-7)
    return network


def main_texts(pages: list[str | None], network: Network) -> list[str]:
    """The main text of each page; pages with similar numbers of blocks are read together."""
    blocks = [page_blocks(page or "") for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while order:
        size = max(1, min(PAGES_AT_ONCE, 20_000 // len(blocks[order[-1]])))
        chosen, order = order[-size:], order[:-size]
        chances = network.chances(*padded([block_vectors(blocks[i]) for i in chosen]))
        for i, row in zip(chosen, chances, strict=True):
            texts[i] = "\n".join(b[1] for b, c in zip(blocks[i], row, strict=False) if c > 0.5)
    return texts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars, the text's code points, of every row of page_id, url, html."""
    bound_batches(pages.sparkSession)
    network = trained_network()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = main_texts(batch["html"].to_pylist(), network)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
