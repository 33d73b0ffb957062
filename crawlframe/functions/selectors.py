"""Extract elements and field values from a page with simple CSS selectors."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import Literal, NamedTuple

from crawlframe.functions.markup import Element
from crawlframe.settings import ConfigError

_CONDITION_PATTERN = (
    r"([.#])([\w-]+)"
    r"|\[([\w-]+)(?:=([^\]]*))?\]"
    r"|:(contains|nth-of-type(?=\([1-9][0-9]*\)))\(([^)]*)\)"
)
_STEP_PATTERN = re.compile(
    rf"(\s*>\s*|\s+|\A)(?=\S)([\w-]+|\*|(?=[.#\[:]))((?:{_CONDITION_PATTERN})*)"
)

# These can match an element even if the tag does not appear in the page source.
_IMPLICIT_TAGS = ("*", "html", "tbody", "tr")

# A word in an attribute value appears verbatim in the source unless a letter is entity-encoded.
_PLAIN_WORD = re.compile(r"[A-Za-z]{3,}")
_ESCAPED_LETTER = (
    r"(?i)&(#0*([6-9]\d|1[0-2]\d)(?!\d)|#x0*[4-7][\da-f](?![\da-f])|fjlig)"
)

# Unicode whitespace, excluding the four separator control characters that Python's \s also matches.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def squish(text: str) -> str:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return _WHITE_SPACE.sub(" ", text).strip(" ")


class _SelectorStep(NamedTuple):
    is_child: bool
    tag: str
    tests: list[tuple[str, str | None]]

    def accepts(self, element: Element) -> bool:
        if not element.tag or self.tag not in ("*", element.tag):
            return False
        for kind, value in self.tests:
            if kind == ".":
                is_match = value in (element.attribute("class") or "").split()
            elif kind == ":contains":
                is_match = value in element.text()
            elif kind == ":nth-of-type":
                same_tag_siblings = (
                    e
                    for e in element.parent.children
                    if getattr(e, "tag", "") == element.tag
                )
                is_match = element in islice(
                    same_tag_siblings, int(value) - 1, int(value)
                )
            else:
                actual = element.attribute(kind)
                is_match = actual is not None and value in (None, actual)
            if not is_match:
                return False
        return True


def _parse_condition(match: re.Match) -> tuple[str, str | None]:
    prefix, identifier, attribute, value, pseudo_class, argument = match.groups()
    if prefix:
        return ("id" if prefix == "#" else ".", identifier)
    if attribute:
        return (attribute.lower(), value and value.strip("\"'"))
    return (f":{pseudo_class}", argument.strip("\"'"))


class Selector:
    """A CSS selector made of steps joined by descendant (space) or child ('>') combinators.

    A step is a tag or '*', followed by any of `.class`, `#id`, `[attribute]`, `[attribute=value]`,
    `:contains(text)` and `:nth-of-type(n)`.
    """

    def __init__(self, text: str) -> None:
        matches = list(_STEP_PATTERN.finditer(text))
        if not matches or "".join(match[0] for match in matches) != text:
            raise ConfigError(f"invalid selector: {text!r}")
        self.steps = [
            _SelectorStep(
                ">" in combinator,
                tag.lower() or "*",
                [
                    _parse_condition(m)
                    for m in re.finditer(_CONDITION_PATTERN, conditions)
                ],
            )
            for combinator, tag, conditions in (
                match.group(1, 2, 3) for match in matches
            )
        ]

    def required_patterns(self) -> list[str]:
        """Return regexes that must all occur in a page's source for this selector to match."""
        tag_patterns = {
            f"(?i)<{step.tag}" for step in self.steps if step.tag not in _IMPLICIT_TAGS
        }
        conditions = [
            cond for step in self.steps for cond in step.tests if cond[0][0] != ":"
        ]
        attribute_patterns = {f"(?i){name}" for name, _ in conditions if name != "."}
        words = {
            word for _, value in conditions for word in _PLAIN_WORD.findall(value or "")
        }
        return [
            *(f"{word}|{_ESCAPED_LETTER}" for word in sorted(words)),
            *sorted(tag_patterns | attribute_patterns),
        ]

    def select(self, scope: Element) -> list[Element]:
        """Return the matching descendants of `scope` in document order."""
        last_index = len(self.steps) - 1
        cache = [{None: False} for _ in self.steps]
        return [
            e
            for e in scope.descendants(self.steps[last_index].tag)
            if self._matches(e, last_index, cache)
        ]

    def _matches(self, element: Element, step_index: int, cache: list[dict]) -> bool:
        """Return whether an element matches the selector up to and including `step_index`.

        `cache` memoizes, per step, whether an element or one of its ancestors matches, so no
        ancestor is traversed twice.
        """
        step = self.steps[step_index]
        if not step.accepts(element):
            return False
        if not step_index or step.is_child:
            return not step_index or self._matches(
                element.parent, step_index - 1, cache
            )
        step_cache = cache[step_index - 1]
        visited = []
        ancestor = element.parent
        while ancestor not in step_cache and not self._matches(
            ancestor, step_index - 1, cache
        ):
            visited.append(ancestor)
            ancestor = ancestor.parent
        is_match = step_cache.setdefault(ancestor, True)
        step_cache.update(dict.fromkeys(visited, is_match))
        return is_match


@dataclass(frozen=True)
class Field:
    """A field of a scraped record, extracted from the text or `attribute` of matching elements.

    `take` selects the result: 'first' returns the first match (or `missing` if there is none),
    'all' concatenates the matches, and 'list' returns them as a list.
    """

    name: str
    selector: str
    take: Literal["first", "all", "list"] = "first"
    attribute: str | None = None
    keep_space: bool = False
    missing: str | None = ""

    def __post_init__(self) -> None:
        if self.take not in ("first", "all", "list") or not self.compiled:
            raise ConfigError(f"field {self.name!r} cannot take {self.take!r}")

    @cached_property
    def compiled(self) -> Selector:
        """The compiled selector."""
        return Selector(self.selector)

    @property
    def column(self) -> str:
        """The field's DDL column definition."""
        return f"`{self.name}` {'array<string>' if self.take == 'list' else 'string'}"

    def read(self, scope: Element) -> str | list[str] | None:
        """Extract the field's value from a page or one of its elements."""
        matches = self.compiled.select(scope)[: 1 if self.take == "first" else None]
        values = [
            e.attribute(self.attribute) or "" if self.attribute else e.text()
            for e in matches
        ]
        normalize = str if self.keep_space else squish
        if self.take == "list":
            return [normalize(text) for text in values]
        return normalize("".join(values)) if values else self.missing
