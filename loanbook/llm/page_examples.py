"""Generate training examples for the block labeller without manual labelling.

Pages with semantic article markup are labelled from that markup. Their words also fill synthetic
pages with varied layouts and semantic, random or empty class names, so the labeller learns to rely
on block order, links and length when the markup is uninformative.
"""

import html
import random
from collections.abc import Sequence

from loanbook.llm.block_labeller import Example
from loanbook.llm.html_blocks import parse_blocks, tag_bit

# Maps each boilerplate section type to its semantic HTML tag and common class names.
BOILERPLATE_SECTIONS = {
    "menu": ("nav", "menu nav navbar navigation breadcrumb breadcrumbs pagination"),
    "header": ("header", "masthead topbar banner branding"),
    "footer": ("footer", "footer foot colophon copyright legal contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side widget related recommended popular share social",
    ),
    "notice": ("dialog", "cookie cookies consent notice alert popup modal disclaimer"),
    "advert": ("aside", "ad ads advert advertisement sponsor sponsored promo"),
    "form": ("form", "newsletter subscribe signup login search"),
    "comments": ("section", "comments comment replies reply discussion responses"),
}
_ARTICLE_NAMES = "content post entry story text article main".split()
_WRAPPER_NAMES = (
    "container wrapper wrap page row col inner layout site box body".split()
)
_BOILERPLATE_NAMES = {
    name for _, names in BOILERPLATE_SECTIONS.values() for name in names.split()
}
# A private-use character that marks main text in synthetic pages and is removed after parsing.
_MAIN_TEXT_MARKER = "\ue000"


def label_from_markup(page: str) -> Example | None:
    """Label a page by its ``article`` element, or else ``main``; return None if neither has text."""
    aside_bit = tag_bit("aside")
    blocks = parse_blocks(
        page, lambda name: aside_bit if name.lower() in _BOILERPLATE_NAMES else 0
    )
    boilerplate_mask = sum(
        map(tag_bit, ("aside", "nav", "footer", "form", "dialog", "button"))
    )
    for landmark_bit in map(tag_bit, ("article", "main")):
        labels = [
            block.path & (landmark_bit | boilerplate_mask) == landmark_bit
            for block in blocks
        ]
        if any(labels):
            return Example(parse_blocks(page), labels)
    return None


def generate_synthetic_examples(
    words: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate labelled pages with random layouts and text sampled from ``words``."""
    generator = _SyntheticPageGenerator(words, random.Random(seed))
    examples = []
    for _ in range(count):
        blocks = parse_blocks(generator.page())
        clean_blocks = [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ]
        examples.append(
            Example(clean_blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks])
        )
    return examples


class _SyntheticPageGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self.words = [
            html.escape(word) for word in words if _MAIN_TEXT_MARKER not in word
        ] or ["lorem"]
        self.words *= 1 + 400 // len(self.words)
        self.chance, self.telling = rng, 1.0

    def page(self) -> str:
        self.telling = self.chance.choice([1.0, 1.0, 0.8, 0.5, 0.0])
        preamble = self.some(notice=0.4, header=0.6, menu=0.8, advert=0.3)
        content = self.some(sidebar=0.2, advert=0.1) + self.maybe(0.95, self.article())
        content += self.some(advert=0.2, comments=0.5, form=0.2, sidebar=0.4)
        content = self.chance.choice(
            [content, f"<main>{content}</main>", self.wrapped(content)]
        )
        body = self.wrapped(
            preamble + content + self.some(form=0.2, footer=0.8, notice=0.2)
        )
        layouts = [
            body,
            self.wrapped(self.article()),
            self.main_block(),
            _MAIN_TEXT_MARKER + self.prose(8),
        ]
        return (
            self.maybe(0.9, "<body>") + self.chance.choices(layouts, [32, 6, 2, 1])[0]
        )

    def article(self) -> str:
        heading_tag = self.chance.choice(["h1", "h1", "h2"])
        title = f"<{heading_tag}>{_MAIN_TEXT_MARKER}{self.text(1, 12)}</{heading_tag}>"
        body = [
            self.maybe(
                0.75, self.chance.choice([title, title, f"<header>{title}</header>"])
            )
        ]
        for _ in range(self.chance.choice([1, 1, 2, 3, 5, 8, 14, 25])):
            body.append(self.main_block())
            if self.chance.random() < 0.08 * self.telling:
                section = self.chance.choice(["advert", "sidebar", "form", "notice"])
                body.append(self.part(section, telling=1))
        if self.chance.random() < 0.2 * self.telling:
            body.append(
                self.part(self.chance.choice(["comments", "footer", "menu"]), 1)
            )
        tag = self.chance.choice(["article", "article", "main"])
        return self.element(
            tag, _ARTICLE_NAMES, self.wrapped("".join(body)), self.telling
        )

    def main_block(self) -> str:
        prose = _MAIN_TEXT_MARKER + self.prose(120)
        phrase = _MAIN_TEXT_MARKER + self.text(1, 9)
        rare_blocks = [
            f"<h2>{phrase}</h2>",
            f"<h3>{phrase}</h3>",
            f"<h4>{phrase}</h4>",
            f"<p><a>{phrase}</a></p>",
            f"<figure><figcaption>{phrase}</figcaption></figure>",
            f"<dl><dt>{phrase}<dd>{prose}</dl>",
            f"<ul><li>{phrase}<li>{prose}<li>{phrase}</ul>",
            f"<ol><li>{phrase}<li>{phrase}</ol>",
            f"<blockquote><p>{prose}</blockquote>",
            f"<table><tr><th>{phrase}<th>{phrase}<tr><td>{phrase}<td>{phrase}</table>",
            f"<pre>{prose}</pre>",
            f"<section><div>{prose}</div></section>",
            f"{prose}<br>",
            f"<p>{prose} {self.link()} {self.prose(30)}</p>",
        ]
        return (
            self.chance.choice(rare_blocks)
            if self.chance.random() < 0.3
            else f"<p>{prose}</p>"
        )

    def part(self, section: str, telling: float) -> str:
        tag, class_names = BOILERPLATE_SECTIONS[section]
        heading = self.maybe(0.6, f"<h3>{self.text(1, 3)}</h3>")
        line = self.chance.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(
            self.prose(35)
        )
        if section == "menu":
            content = self.links()
        elif section == "header":
            logo = self.chance.choice([self.link(), self.text(1, 4)])
            content = self.chance.choice([f"<h1>{logo}</h1>", f"<div>{logo}</div>"])
            content += self.maybe(0.3, line) + self.maybe(0.5, self.links())
        elif section in ("footer", "sidebar"):
            links = self.links()
            content = self.chance.choice(
                [line, heading + links, heading + line + links]
            )
        elif section == "comments":
            content = heading + "".join(
                self.comment() for _ in range(self.chance.randint(1, 5))
            )
        elif section == "form":
            content = f"{self.maybe(0.5, line)}<label>{self.text(1, 3)}</label><button>OK</button>"
        else:
            content = line + self.chance.choice(
                ["", self.link(), "<button>OK</button>"]
            )
        return self.element(tag, class_names.split(), self.wrapped(content), telling)

    def comment(self) -> str:
        tag = self.chance.choice(["div", "div", "li", "article"])
        author = self.chance.choice([self.link(), self.text(1, 3)])
        byline = self.maybe(1 - self.telling / 2, f"<div>{author}</div>")
        return f"<{tag}>{byline}<p>{self.prose(70)}</p></{tag}>"

    def element(
        self, tag: str, class_names: Sequence[str], content: str, telling: float
    ) -> str:
        class_name = self.chance.choice(class_names)
        if self.chance.random() >= telling:
            tag = "div"
            class_name = self.maybe(
                0.5, "".join(self.chance.choices("bcdfghjkxz", k=4))
            )
        elif self.chance.random() < 0.5:
            tag = "div"
        elif tag != "section":
            class_name = self.maybe(0.3, class_name)
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def wrapped(self, content: str) -> str:
        for _ in range(self.chance.choices([0, 1, 2, 4, 7], [14, 3, 1, 1, 1])[0]):
            content = (
                f'<div class="{self.chance.choice(_WRAPPER_NAMES)}">{content}</div>'
            )
        return content

    def some(self, **probabilities: float) -> str:
        sections = [
            section
            for section, prob in probabilities.items()
            if self.chance.random() < prob
        ]
        return "".join(self.part(section, self.telling) for section in sections)

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.chance.random() < probability else ""

    def links(self) -> str:
        links = [self.link() for _ in range(self.chance.randint(1, 7))]
        return self.chance.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def link(self) -> str:
        return f"<a>{self.text(1, self.chance.choice([2, 8]))}</a>"

    def prose(self, max_words: int) -> str:
        return self.text(
            1, self.chance.choice([max_words // 4, max_words])
        ) + self.maybe(0.85, ".")

    def text(self, min_words: int, max_words: int) -> str:
        start = self.chance.randrange(len(self.words) - max_words)
        return " ".join(
            self.words[start : start + self.chance.randint(min_words, max_words)]
        )
