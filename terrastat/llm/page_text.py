"""Main text of web pages: a recurrent network labels the blocks of a page in their order.

A page becomes the sequence of its leaf blocks, each with the path of tags, classes and ids above it
and its words. A bidirectional LSTM reads one vector per block, made of hashed path and word
embeddings and a few measures, so each verdict rests on the whole page. It is trained in numpy on
pages laid out at random from block texts of the given corpus, where every block's role is known.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.texts import slices, spread

# Tags that start a block, and tags without an end.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir
    div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main
    menu nav noscript ol option p pre section select summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("hr br img input meta link wbr area base col embed source track".split())
CLOSED_BY_BLOCKS = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6"))
CLOSED_BY_SAME = frozenset(("li", "dt", "dd", "td", "th", "tr", "option"))

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template|textarea|svg|math|iframe|object|canvas|audio|video|noscript)"
    r"(?=[\s>/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z|([^<]+|<)",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[a-z]+")

PATH_BINS, WORD_BINS = 1024, 1024
PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 16, 6, 6, 20


def _path_scale(n: np.ndarray) -> np.ndarray:
    """A telling name keeps most of its weight on a long path."""
    return np.sqrt(n)


def _word_scale(n: np.ndarray) -> np.ndarray:
    """The mean of all words, so that long blocks read like short ones."""
    return np.maximum(n, 4) / 3


@dataclass
class Block:
    text: str
    path: list[int]
    linked: float  # share of the text inside links


@lru_cache(maxsize=1 << 16)
def _bin(word: str, bins: int) -> int:
    return zlib.crc32(word.encode()) % bins


@lru_cache(maxsize=1 << 14)
def _path_bins(tag: str, attributes: str) -> tuple[int, ...]:
    named = " ".join(" ".join(x) for x in _NAMES.findall(attributes)).lower()
    return tuple(_bin(x, PATH_BINS) for x in (f"<{tag}>", *_NAME_WORDS.findall(named)))


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page that hold text, with references decoded and white space joined."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[int, ...]]] = []
    parts: list[str] = []
    linked = depth = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = [x for _, bins in stack for x in bins] or [0]
            found.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for match in _PIECE.finditer(page):
        _, ending, tag, attributes, text = match.groups()
        if text:
            parts.append(text)
            linked += len(text) if depth else 0
        elif tag:
            tag = tag.lower()
            if tag == "a":
                depth = max(0, depth + (-1 if ending else 1))
            elif tag == "br":
                parts.append(" ")
            elif tag in BLOCK_TAGS:
                close()
                depth = 0
                if ending:
                    at = next((n for n in range(len(stack) - 1, -1, -1) if stack[n][0] == tag), None)
                    if at is not None:
                        del stack[at:]
                else:
                    if stack and (stack[-1][0] in CLOSED_BY_BLOCKS
                                  or tag == stack[-1][0] and tag in CLOSED_BY_SAME):
                        stack.pop()
                    if tag not in VOID:
                        stack.append((tag, _path_bins(tag, attributes or "")))
    close()
    return found


@dataclass
class Features:
    """Blocks of several pages: bins and their owners, measures, and blocks by page."""

    path: tuple[np.ndarray, np.ndarray]
    words: tuple[np.ndarray, np.ndarray]
    measures: np.ndarray
    lengths: np.ndarray


def features(pages: list[list[Block]]) -> Features:
    every = [block for page in pages for block in page]
    paths = [block.path for block in every]
    words = [[_bin(w, WORD_BINS) for w in block.text.lower().split()] or [0] for block in every]
    lengths = np.array([len(page) for page in pages])
    sizes = np.array([len(block.text) for block in every], np.float32)
    place = np.concatenate([np.arange(n) / max(1, n - 1) for n in lengths]) if every else sizes
    measures = np.stack([np.log1p(sizes) / 8, [block.linked for block in every], place,
                         [block.text[-1] in ".!?…" for block in every], sizes < 40,
                         ["©" in block.text for block in every]], 1).astype(np.float32)
    pack = lambda rows: (np.fromiter((x for row in rows for x in row), np.int64),
                         np.repeat(np.arange(len(rows)), [len(row) for row in rows]))
    return Features(pack(paths), pack(words), measures, lengths)


@dataclass
class Labeller:
    """Weights of the network, by name."""

    w: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 0) -> Labeller:
        draw, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + MEASURES
        w = {"path": draw.normal(0, 0.3, (PATH_BINS, PATH_SIZE)), "words": draw.normal(0, 0.1, (WORD_BINS, WORD_SIZE)),
             "out": draw.normal(0, 0.2, (2 * HIDDEN + size, 1)), "bias": np.zeros(1)}
        for way in ("ahead", "back"):
            w[way] = draw.normal(0, 0.2, (size + HIDDEN, 4 * HIDDEN))
            w[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        return cls({name: x.astype(np.float32) for name, x in w.items()})

    def inputs(self, f: Features) -> np.ndarray:
        columns = []
        for (bins, owner), table, scale in ((f.path, self.w["path"], _path_scale), (f.words, self.w["words"], _word_scale)):
            n = np.bincount(owner, minlength=len(f.measures))[:, None]
            starts = np.searchsorted(owner, np.arange(len(f.measures)))
            columns.append(np.add.reduceat(table[bins], starts, axis=0) / scale(n))
        return np.concatenate([*columns, f.measures], 1).astype(np.float32)

    def forward(self, f: Features, keep: list | None = None) -> np.ndarray:
        """The log-odds that a block is main text, by block; ``keep`` collects what learning needs."""
        x = self.inputs(f)
        ends = np.cumsum(f.lengths)
        longest = int(f.lengths.max())
        steps = np.arange(longest)
        inside = steps[None, :] < f.lengths[:, None]
        ahead = np.where(inside, (ends - f.lengths)[:, None] + steps, 0)
        back = np.where(inside, ends[:, None] - 1 - steps, 0)
        states = []
        for way, rows in (("ahead", ahead), ("back", back)):
            weights, bias = self.w[way], self.w[f"{way}_bias"]
            given = x @ weights[:x.shape[1]] + bias
            h = c = np.zeros((len(f.lengths), HIDDEN), np.float32)
            out = np.zeros((len(x), HIDDEN), np.float32)
            trace = []
            for step in range(longest):
                gates = given[rows[:, step]] + h @ weights[x.shape[1]:]
                i, g, o = _sigmoid(gates[:, :HIDDEN]), np.tanh(gates[:, 2 * HIDDEN:3 * HIDDEN]), _sigmoid(gates[:, 3 * HIDDEN:])
                forget = _sigmoid(gates[:, HIDDEN:2 * HIDDEN])
                new = forget * c + i * g
                if keep is not None:
                    trace.append((h, c, i, forget, g, o, new))
                c, h = new, o * np.tanh(new)
                own = inside[:, step]
                out[rows[own, step]] = h[own]
            states.append(out)
            if keep is not None:
                keep.append((way, rows, inside, trace))
        joined = np.concatenate([*states, x], 1)
        if keep is not None:
            keep.append((x, joined))
        return (joined @ self.w["out"] + self.w["bias"])[:, 0]

    def gradients(self, f: Features, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, by back-propagation through both directions."""
        keep: list = []
        wrong = ((_sigmoid(self.forward(f, keep)) - labels) / len(labels))[:, None].astype(np.float32)
        x, joined = keep.pop()
        grads = {"out": joined.T @ wrong, "bias": wrong.sum(0)}
        to_joined = wrong @ self.w["out"].T
        to_x = to_joined[:, 2 * HIDDEN:].copy()
        for n, (way, rows, inside, trace) in enumerate(keep):
            to_out = to_joined[:, n * HIDDEN:(n + 1) * HIDDEN]
            weights = self.w[way]
            to_given = np.zeros((len(x), 4 * HIDDEN), np.float32)
            to_weights = np.zeros((HIDDEN, 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((len(f.lengths), HIDDEN), np.float32)
            for step in range(len(trace) - 1, -1, -1):
                h, c, i, forget, g, o, new = trace[step]
                own = inside[:, step:step + 1]
                dh = (dh + to_out[rows[:, step]]) * own
                squashed = np.tanh(new)
                dc = (dc + dh * o * (1 - squashed**2)) * own
                gates = np.concatenate([dc * g * i * (1 - i), dc * c * forget * (1 - forget),
                                        dc * i * (1 - g**2), dh * squashed * o * (1 - o)], 1)
                to_given[rows[own[:, 0], step]] = gates[own[:, 0]]
                to_weights += h.T @ gates
                dh, dc = gates @ weights[x.shape[1]:].T, dc * forget
            grads[way] = np.concatenate([x.T @ to_given, to_weights])
            grads[f"{way}_bias"] = to_given.sum(0)
            to_x += to_given @ weights[:x.shape[1]].T
        at = 0
        for name, (bins, owner), size, scale in (("path", f.path, PATH_SIZE, _path_scale), ("words", f.words, WORD_SIZE, _word_scale)):
            n = scale(np.bincount(owner, minlength=len(x)))[:, None]
            grads[name] = np.zeros_like(self.w[name])
            np.add.at(grads[name], bins, (to_x[:, at:at + size] / n)[owner])
            at += size
        return grads


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


# Markup that training pages put around main text and around everything else. `%` is the content.
MAIN = ("<article>%</article>", "<main>%</main>", "<div class=content>%</div>", "<div id=content>%</div>",
        "<main><article class=post>%</article></main>", "<div class='entry-content'>%</div>",
        "<section class=article-body>%</section>", "<div id=main><div class=text>%</div></div>",
        "<div class=story>%</div>", "<div role=main>%</div>", "<div>%</div>")
AROUND = ("<nav>%</nav>", "<nav><ul>%</ul></nav>", "<header>%</header>", "<footer>%</footer>", "<aside>%</aside>",
          "<form>%</form>", *(f"<div {kind}={name}>%</div>" for kind in ("class", "id") for name in (
              "ad", "ads", "advert", "advertisement", "banner", "breadcrumbs", "comments", "comment", "consent",
              "cookie", "cookie-notice", "footer", "header", "legal", "menu", "nav", "navbar", "newsletter", "notice",
              "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "widget", "warning")),
          "<section class=comments>%</section>", "<section id=comments>%</section>", "<ul class=menu>%</ul>",
          "<ol class=comment-list>%</ol>", "<div role=navigation>%</div>", "<div role=banner>%</div>",
          "<div class='alert notice'>%</div>", "<div role=contentinfo>%</div>", "<div role=complementary>%</div>")
LEAVES = ("<p>%</p>", "<p>%", "<h2>%</h2>", "<h3>%</h3>", "<div>%</div>", "<li>%</li>", "<blockquote>%</blockquote>",
          "<pre>%</pre>", "<td>%</td>", "<p><b>%</b></p>", "<p>%<br>")


def training_page(texts: list[str], draw: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A page of random layout and the role of each of its blocks; some pages and blocks are many times as long
    as most."""
    longer = 1 if draw.random() < 0.93 else int(draw.integers(4, 25))
    pick = lambda options: options[int(draw.integers(len(options)))]
    found: list[tuple[str, bool]] = []

    def leaves(n: int, main: bool) -> str:
        out = []
        for _ in range(n):
            text = pick(texts)
            if draw.random() < 0.05:
                text = " ".join([text, *(pick(texts) for _ in range(int(draw.integers(2, 40))))])
            if not main and draw.random() < 0.7:
                text = " ".join(text.split()[:int(draw.integers(1, 12))])
            leaf = pick(LEAVES[:6] if draw.random() < 0.7 else LEAVES)
            if not main and draw.random() < 0.6:
                leaf = pick(("<li><a href=/>%</a></li>", "<a href=/>%</a>", "%", "<p>%</p>", "<label>%</label>"))
            out.append(leaf.replace("%", html.escape(text)))
        return "".join(out)

    def around() -> None:
        found.append((pick(AROUND).replace("%", leaves(int(draw.integers(1, 7)), False)), False))

    for _ in range(int(draw.integers(0, 4))):
        around()
    wrapper = pick(MAIN[:1] if draw.random() < 0.3 else MAIN)
    first, last = wrapper.split("%")
    title = f"<h1>{html.escape(' '.join(pick(texts).split()[:9]))}</h1>" if draw.random() < 0.8 else ""
    found.append((first + title + leaves(longer * int(draw.integers(0 if title else 1, 15)), True), True))
    if draw.random() < 0.3:  # an advert or a share bar inside the article
        around()
        found.append((leaves(int(draw.integers(1, 6)), True), True))
    found.append((last, True))
    for _ in range(int(draw.integers(0, 4))):
        around()
    marked = "".join(f"{part}" for part, _ in found)
    # Roles follow from how many blocks the page has up to the end of each part.
    page, labels, so_far = blocks(f"<html><body>{marked}</body></html>"), [], ""
    for part, main in found:
        so_far += part
        labels += [main] * (len(blocks(f"<html><body>{so_far}<hr>")) - len(labels))
    return page, labels[:len(page)]


def train(texts: list[str], pages: int = 700, rounds: int = 5, seed: int = 0) -> Labeller:
    """Fit the network with Adam on pages made from these block texts."""
    draw = np.random.default_rng(seed)
    made = [training_page(texts, draw) for _ in range(pages)]
    made = [(page, labels) for page, labels in made if page and len(page) == len(labels)]
    model = Labeller.fresh(seed)
    mean = {name: np.zeros_like(x) for name, x in model.w.items()}
    square = {name: np.zeros_like(x) for name, x in model.w.items()}
    step = 0
    for turn in range(rounds):
        # Pages of similar length learn together, as a batch takes as many steps as its longest page.
        order = sorted(draw.permutation(len(made)), key=lambda x: len(made[x][0]) // 40)
        for start in draw.permutation(range(0, len(order), 25)):
            some = [made[x] for x in order[start:start + 25]]
            labels = np.array([label for _, own in some for label in own], np.float32)
            step += 1
            for name, grad in model.gradients(features([page for page, _ in some]), labels).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad**2 - square[name])
                rate = 0.01 * (1 - turn / (rounds + 1))
                model.w[name] -= (rate * mean[name] / (1 - 0.9**step)
                                  / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def fit(pages: DataFrame, sample: int = 200) -> Labeller:
    """Train on layouts filled with block texts of ``sample`` pages, chosen by a hash of their id."""
    chosen = (pages.where("html is not null").select("page_id").distinct()
              .orderBy(spread("page_id"), "page_id").limit(sample))
    rows = (pages.where("html is not null").join(F.broadcast(chosen), "page_id", "left_semi")  # ``sample`` ids at most
            .select("page_id", "html").orderBy("page_id", "html").limit(sample))
    texts = [block.text for row in rows.collect() for block in blocks(row.html)]
    return train(texts or ["No text."])


def main_text(pages: list[str], model: Labeller) -> list[str]:
    """The blocks labelled as main text, joined by blanks, by page."""
    cut = [blocks(page) for page in pages]
    filled = [page for page in cut if page]
    if not filled:
        return [""] * len(pages)
    kept = iter(model.forward(features(filled)) > 0)
    return [" ".join(block.text for block, keep in zip(page, [next(kept) for _ in page], strict=True) if keep)
            for page in cut]


def _extract(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for whole in slices(batches, "html", 2 << 20):
        for start in range(0, whole.num_rows, 128):
            batch = whole.slice(start, 128)
            texts = main_text([page or "" for page in batch.column("html").to_pylist()], model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of the whole page and its ``n_chars``.

    A null or empty page, or one without main text, gives an empty text. Broken markup is read as
    far as it goes. Repeated rows and other columns do no harm.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    return pages.select("page_id", "url", "html").mapInArrow(
        partial(_extract, model=shared), "page_id long, url string, text string, n_chars long")
