"""Synthetic web pages with their main text, for training when no labelled real pages are available."""

from __future__ import annotations

import re
import tomllib
from importlib import resources
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LABELLED_PAGES_DIR = resources.files(__package__) / "labelled_pages"
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?:(\?)|\*(\d+)-(\d+))?\}")
_MAIN_BLOCK = re.compile(r"\[\[(.*?)\]\]")
_TAG = re.compile("<[^>]+>")


class _PageGenerator:
    """Generates pages from the templates in `layouts.toml`, whose header comment documents the syntax."""

    def __init__(self, seed: int) -> None:
        self._layouts = tomllib.loads(
            (_LABELLED_PAGES_DIR / "layouts.toml").read_text("utf-8")
        )
        self._random = Random(seed)
        self._words = [
            self._invent("abcdefghiklmnoprstuvwäé", 2, 9) for _ in range(20_000)
        ]
        self._fillers = {
            "words": self._words,
            "prose": [
                word + self._random.choice([*[""] * 12, ",", "."])
                for word in self._words
            ],
            "junk": [
                self._invent("abcxyz0123456789#$%*|=:/.-_@©", 1, 12)
                for _ in range(5000)
            ],
        }

    def page(self) -> tuple[str, str]:
        page_style = {
            name: [self._random.choice(variants)]
            for name, variants in self._layouts["habits"].items()
        }
        annotated_html = self._expand("{page}", self._layouts["parts"] | page_style)
        return _MAIN_BLOCK.sub(r"\1", annotated_html), "\n".join(
            _TAG.sub("", block) for block in _MAIN_BLOCK.findall(annotated_html)
        )

    def _invent(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _expand(self, template: str, templates: dict[str, list[str]]) -> str:
        def expand_placeholder(match: re.Match) -> str:
            name, optional, min_count, max_count = match.groups()
            count = self._random.getrandbits(1) if optional else 1
            if max_count:
                # Sample the repeat count log-uniformly.
                count = (
                    int(
                        (int(min_count) + 1)
                        * ((int(max_count) + 2) / (int(min_count) + 1))
                        ** self._random.random()
                    )
                    - 1
                )
            if name in self._fillers:
                text = " ".join(self._random.choices(self._fillers[name], k=count))
                return text.rstrip(",.") + "." if name == "prose" else text
            if name in ("noise", "number"):
                return (
                    self._invent("bcdfgjkqvxz", 4, 6)
                    if name == "noise"
                    else self._invent("0123456789", 1, 2)
                )
            return "".join(
                self._expand(self._random.choice(templates[name]), templates)
                for _ in range(count)
            )

        return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)


def load_labelled_pages() -> list[tuple[str, str]]:
    def read_resource(filename: str) -> str:
        return (_LABELLED_PAGES_DIR / filename).read_text("utf-8").strip()

    names = sorted(
        file.name.removesuffix(".html")
        for file in _LABELLED_PAGES_DIR.iterdir()
        if file.name.endswith(".html")
    )
    return [
        (read_resource(f"{name}.html"), read_resource(f"{name}.txt")) for name in names
    ]


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    generator = _PageGenerator(seed)
    return [generator.page() for _ in range(count)]


def example_pages(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Return `html` and `main_text` for a few hand-labelled pages and `count` pages generated from templates."""
    html, main_text = zip(*load_labelled_pages(), *generate_synthetic_pages(count))
    return spark.createDataFrame(pa.table({"html": html, "main_text": main_text}))
