"""Model providers and their offline defaults.

A provider owns only the inference call: it maps a batch of inputs to a batch of outputs of the
same length and is pickled to the tasks, where Spark calls it once per Arrow batch. Spark owns
batching, parallelism, schemas and error capture. The defaults below are deterministic stand-ins
that work without a network: they exercise the data flow end to end and are not a substitute
for a real language or embedding model's quality. Plug a real model in by passing an object with
the same method.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from typing import Protocol


class Embedder(Protocol):
    dim: int

    def embed(self, texts: list[str | None]) -> list[list[float] | None]: ...


class TextModel(Protocol):
    def generate(self, prompts: list[str], temperature: float, max_output_tokens: int) -> list[str]: ...


class DocumentModel(Protocol):
    def extract(self, contents: list[bytes]) -> list[dict]: ...


class GraphModel(Protocol):
    def generate(self, texts: list[str]) -> list[str]: ...


_TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


# The fixed task instruction placed before every query text when queries are embedded.
QUERY_INSTRUCTION = "Represent this technical patent component for semantic search: "


class HashingEmbedder:
    """Signed feature hashing (Weinberger et al., 2009) of lower-cased word tokens, unit length.

    A token's bucket is the first 8 hex digits of its MD5 modulo `dim`; bit 31 of the same number
    gives its sign. Texts without tokens get no vector. The query instruction steers models that were
    trained on it; here its words would only drown the query's, so they count for nothing.
    """

    def __init__(self, dim: int = 64):
        self.dim = dim
        self._cache: dict[str, tuple[int, float]] = {}

    def _slot(self, token: str) -> tuple[int, float]:
        slot = self._cache.get(token)
        if slot is None:
            h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
            slot = (h % self.dim, -1.0 if (h >> 31) & 1 else 1.0)
            if len(self._cache) < 200_000:
                self._cache[token] = slot
        return slot

    def embed(self, texts: list[str | None]) -> list[list[float] | None]:
        out: list[list[float] | None] = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            vec = [0.0] * self.dim
            for tok in _TOKEN.findall(text.removeprefix(QUERY_INSTRUCTION).lower()):
                i, s = self._slot(tok)
                vec[i] += s
            n = math.sqrt(sum(v * v for v in vec))
            out.append([v / n for v in vec] if n > 0 else None)
        return out


# Words the offline text model treats as marks of a technical topic (our own choice).
TECHNICAL_WORDS = (
    "actuator algorithm antenna battery bearing circuit coil compression compressor controller coolant "
    "current data device electrode encoder encryption energy engine filter fluid gear heat housing "
    "inverter laser lens membrane motor nozzle optics processor protocol pump radio robot rotor "
    "semiconductor sensor shaft signal software stator system thermal torque transceiver turbine valve "
    "voltage wireless"
).split()


class KeywordTextModel:
    """Answers 'Yes' when the user text of a prompt holds a technical word, else 'No'.

    Only the text after the last 'Request:' marker is inspected, because the prompt's own
    instruction mentions technical topics.
    """

    def __init__(self, words: tuple[str, ...] | list[str] = TECHNICAL_WORDS):
        self.words = frozenset(words)

    def generate(self, prompts: list[str], temperature: float = 0.0, max_output_tokens: int = 1024) -> list[str]:
        answers = []
        for prompt in prompts:
            user = prompt.rsplit("Request:", 1)[-1]
            tokens = {t.rstrip("s") for t in _TOKEN.findall(user.lower())} | set(_TOKEN.findall(user.lower()))
            answer = "Yes" if tokens & self.words else "No"
            answers.append(" ".join(answer.split()[:max_output_tokens]))
        return answers


class HeaderDocumentModel:
    """Reads documents laid out as '%PDF-' then 'Key: value' header lines, a blank line and prose.

    Title, Applicant and Abstract headers fill those fields; every Figure header is one diagram
    description; the prose is the text. Real PDFs and drawings need a real document model.
    """

    def extract(self, contents: list[bytes]) -> list[dict]:
        out = []
        for content in contents:
            if content is None or not bytes(content).startswith(b"%PDF-"):
                raise ValueError("not a PDF document")
            text = bytes(content).decode("utf-8", errors="replace")
            head, _, body = text.partition("\n\n")
            fields: dict = {"title": None, "applicant": None, "abstract": None, "diagram_descriptions": []}
            for line in head.split("\n")[1:]:
                key, sep, value = line.partition(":")
                if not sep:
                    continue
                key, value = key.strip().lower(), value.strip()
                if key == "figure":
                    fields["diagram_descriptions"].append(value)
                elif key in ("title", "applicant", "abstract"):
                    fields[key] = value
            fields["text"] = body
            out.append(fields)
        return out


# Invention domains the offline graph model recognises in a document's text (our own choice).
DOMAINS = (
    "agritech", "automotive", "data compression", "encryption", "energy storage", "fluid handling",
    "medical devices", "optics", "robotics", "semiconductors", "thermal management", "wireless communication",
)

_FIGURE = re.compile(r"shows the ([^\W\d_][\w -]*?) in an? ", re.UNICODE)
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n\s*\n")


class HeuristicGraphModel:
    """Builds a component graph from text without a language model.

    Components are the parts named by figure descriptions ('FIG. 2 shows the filter in a side
    view'); a component's function is the first other sentence naming it; two components sharing
    a sentence are connected; the domain is the first known domain named in the text.
    """

    def generate(self, texts: list[str]) -> list[str]:
        replies = []
        for text in texts:
            names = list(dict.fromkeys(m.strip().lower() for m in _FIGURE.findall(text or "")))
            sentences = [s for s in _SENTENCE.split(text or "") if s]
            lowered = [s.lower() for s in sentences]
            comps = []
            for name in names:
                holding = [i for i, s in enumerate(lowered) if name in s and "shows the" not in s]
                function = sentences[holding[0]].strip() if holding else None
                linked = sorted({o for o in names if o != name and any(name in lowered[i] and o in lowered[i] for i in holding)})
                comps.append({"component_name": name, "component_function": function, "connected_to": linked})
            lower_text = (text or "").lower()
            domain = next((d for d in DOMAINS if d in lower_text), None)
            replies.append(json.dumps({"invention_domain": domain, "components": comps}))
        return replies
