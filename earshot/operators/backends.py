"""Service backends for the inference stages and the alert sink.

A backend is a small picklable object with:

* ``stage``: a name used in errors;
* ``encode(col)``: the request as a column expression, built in the JVM;
* ``connect()``: called once per task on an executor, returns a callable
  ``request -> (status, body)`` that may raise on a transport error.

Three kinds are provided: HTTP clients for the remote services, offline
backends with fixed rules (for dry runs and tests, no network), and backends
that load a model once per executor process.
"""

from __future__ import annotations

import json
import threading
import urllib.error
import urllib.request
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Request timeout of every service call, in seconds.
DEFAULT_TIMEOUT = 600.0

# Paths of the remote services, appended to their base URLs.
SPEECH_PATH = "/api/v1/stt"
CLASSIFIER_PATH = "/api/v1/fake-news/predict"
FACT_CHECK_PATH = "/api/v1/fact-check"
ALERT_PATH = "/v1/api/fact-check-events/emit"


# ---------------------------------------------------------------- transports

def urllib_transport(method: str, url: str, body: bytes | None, timeout: float) -> tuple[int, str]:
    """One HTTP exchange with the standard library; raises on transport errors."""
    req = urllib.request.Request(url, data=body, method=method)
    if body is not None:
        req.add_header("Content-Type", "application/json")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def session_transport(pool_size: int = 100) -> Callable[[str, str, bytes | None, float], tuple[int, str]]:
    """A keep-alive HTTP client for one task: a ``requests`` session whose pool holds up to
    ``pool_size`` connections, so concurrent calls reuse connections instead of opening one
    per call.  Falls back to the standard library when ``requests`` is not installed."""
    try:
        import requests
        from requests.adapters import HTTPAdapter
    except ImportError:
        return urllib_transport
    session = requests.Session()
    adapter = HTTPAdapter(pool_connections=4, pool_maxsize=pool_size, max_retries=0)
    session.mount("http://", adapter)
    session.mount("https://", adapter)

    def send(method: str, url: str, body: bytes | None, timeout: float) -> tuple[int, str]:
        headers = {"Content-Type": "application/json"} if body is not None else None
        resp = session.request(method, url, data=body, headers=headers, timeout=timeout)
        return resp.status_code, resp.text

    return send


class _Http:
    stage = "http"
    method = "POST"
    path = ""

    def __init__(self, base_url: str, *, timeout: float = DEFAULT_TIMEOUT,
                 transport: Callable[[str, str, bytes | None, float], tuple[int, str]] | None = None,
                 pool_size: int = 100, calls=None):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout
        self.transport = transport
        self.pool_size = pool_size
        self.calls = calls

    def connect(self):
        """Open this task\'s client: a callable ``request -> (status, body)``."""
        url = self.base_url + self.path
        send = self.transport or session_transport(self.pool_size)
        timeout, method, calls = self.timeout, self.method, self.calls

        def call(request: str) -> tuple[int, str]:
            if calls is not None:
                calls.add(1)
            if method == "GET":
                return send("GET", f"{url}?{request}", None, timeout)
            return send("POST", url, request.encode("utf-8"), timeout)

        return call


class HttpSpeech(_Http):
    """POST ``{"stt_input": [floats]}``; the raw reply body is the transcript."""
    stage = "speech"
    path = SPEECH_PATH

    def encode(self, samples: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return speech_request(samples)


class HttpClassifier(_Http):
    """POST ``{"fake_news": text}``; any reply containing ``true`` flags the text."""
    stage = "classify"
    path = CLASSIFIER_PATH

    def encode(self, text: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return classifier_request(text)


class HttpFactChecker(_Http):
    """GET ``?news_to_check=<url-encoded text>``; reply ``{"is_fake_news", "fact_source"}``."""
    stage = "fact_check"
    method = "GET"
    path = FACT_CHECK_PATH

    def encode(self, text: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return fact_check_query(text)


class HttpAlerts(_Http):
    """POST one JSON alert; status 200 means delivered."""
    stage = "alert"
    path = ALERT_PATH

    def encode(self, payload: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return payload


# ----------------------------------------------------------- request bodies

def speech_request(samples: Column) -> Column:
    """``{"stt_input":[...]}`` from float samples, each written as exactly the number it is."""
    return F.to_json(F.struct(samples.cast("array<double>").alias("stt_input")))


def classifier_request(text: Column) -> Column:
    """``{"fake_news": text}``."""
    return F.to_json(F.struct(text.alias("fake_news")))


def fact_check_query(text: Column) -> Column:
    """``news_to_check=`` and the URL-encoded UTF-8 text (a space becomes ``+``)."""
    return F.concat(F.lit("news_to_check="), F.url_encode(F.coalesce(text, F.lit(""))))


def alert_payload(source: Column, session_id: Column, text: Column, fact_source: Column) -> Column:
    """The alert JSON; null fields are left out."""
    return F.to_json(F.struct(source.alias("source"), session_id.alias("session_id"),
                              text.alias("audio_data"), fact_source.alias("fact_source")))


# ------------------------------------------------------- offline backends

# Samples that the checksum converts at a time, so that long audio needs no copies of its own size.
CHECKSUM_BLOCK = 1 << 16


def checksum_word(samples) -> str:
    """``w`` and two digits of k = sum(sample[i] * (i + 1)) mod 17 (non-negative)."""
    audio, k = np.asarray(samples), 0
    for start in range(0, audio.size, CHECKSUM_BLOCK):
        s = np.rint(audio[start:start + CHECKSUM_BLOCK].astype(np.float64) * 32768.0).astype(np.int64)
        k = (k + int((s * np.arange(start + 1, start + s.size + 1, dtype=np.int64)).sum())) % 17
    return f"w{k:02d}"


class ChecksumSpeech:
    """Offline speech backend: answers a word derived from the audio, order-sensitively.

    Accepts either the float samples or the JSON request body.
    """
    stage = "speech"

    def __init__(self, calls=None):
        self.calls = calls

    def encode(self, samples: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return samples

    def connect(self):
        """Open this task\'s client: a callable ``request -> (status, body)``."""
        calls = self.calls

        def call(request) -> tuple[int, str]:
            if calls is not None:
                calls.add(1)
            if isinstance(request, str):
                request = json.loads(request)["stt_input"]
            return 200, checksum_word(request)

        return call


class KeywordClassifier:
    """Offline classifier: ``true`` when the text holds one of ``tokens`` (case-sensitive)."""
    stage = "classify"

    def __init__(self, tokens=("w03", "w07", "w11"), calls=None):
        self.tokens = tuple(tokens)
        self.calls = calls

    def encode(self, text: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return text

    def connect(self):
        """Open this task\'s client: a callable ``request -> (status, body)``."""
        tokens, calls = self.tokens, self.calls

        def call(text: str) -> tuple[int, str]:
            if calls is not None:
                calls.add(1)
            return 200, "true" if any(t in text for t in tokens) else "false"

        return call


class KeywordFactChecker:
    """Offline fact-checker: confirms text holding a token, the earliest listed token winning."""
    stage = "fact_check"

    def __init__(self, tokens=("w03", "w07"), base="https://facts.example/", calls=None):
        self.tokens = tuple(tokens)
        self.base = base
        self.calls = calls

    def encode(self, text: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return text

    def connect(self):
        """Open this task\'s client: a callable ``request -> (status, body)``."""
        tokens, base, calls = self.tokens, self.base, self.calls

        def call(text: str) -> tuple[int, str]:
            if calls is not None:
                calls.add(1)
            for t in tokens:
                if t in text:
                    return 200, json.dumps({"is_fake_news": True, "fact_source": base + t})
            return 200, json.dumps({"is_fake_news": False})

        return call


class OfflineAlerts:
    """Alert endpoint of dry runs: accepts every payload with status 200 and sends nothing."""
    stage = "alert"

    def __init__(self, calls=None):
        self.calls = calls

    def encode(self, payload: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return payload

    def connect(self):
        """Open this task's client: a callable ``request -> (status, body)``."""
        calls = self.calls

        def call(payload: str) -> tuple[int, str]:
            if calls is not None:
                calls.add(1)
            return 200, ""

        return call


# ------------------------------------------------- models on the executors

_MODELS: dict[str, object] = {}
_MODELS_LOCK = threading.Lock()


def executor_model(key: str, loader: Callable[[], object]):
    """Load a model once per Python worker process and reuse it across tasks."""
    with _MODELS_LOCK:
        if key not in _MODELS:
            _MODELS[key] = loader()
        return _MODELS[key]


class ModelBackend:
    """Runs ``model.predict(request) -> str`` for each row, with the model held per executor.

    ``loader`` is a picklable zero-argument callable that builds or loads the
    model (for example from a shared model folder); it runs once per Python
    worker, not once per task or row.
    """

    def __init__(self, stage: str, loader: Callable[[], object], key: str | None = None, calls=None):
        self.stage = stage
        self.loader = loader
        self.key = key or f"{stage}:{getattr(loader, '__qualname__', repr(loader))}"
        self.calls = calls

    def encode(self, request: Column) -> Column:
        """The request as a column expression, built in the JVM."""
        return request

    def connect(self):
        """Open this task\'s client: a callable ``request -> (status, body)``."""
        model = executor_model(self.key, self.loader)
        calls = self.calls

        def call(request) -> tuple[int, str]:
            if calls is not None:
                calls.add(1)
            return 200, model.predict(request)

        return call


class FrameSpeechModel:
    """A linear speech model: every frame of samples is the token with the greatest score.

    A token scores ``bias + weights . frame`` over 16-bit samples; the
    smallest token wins a tie.  The last frame is filled up with silence.
    Neighbouring frames with the same word say it once, and a token without a
    word is silence.
    """

    def __init__(self, words: list[str | None], bias: list[int], weights: list[list[int]]):
        self.words = words
        self.bias = np.asarray(bias, dtype=np.float64)
        self.weights = np.asarray(weights, dtype=np.float64)

    def predict(self, samples) -> str:
        """The words of one segment of float samples, joined by spaces."""
        x = np.rint(np.asarray(samples, dtype=np.float64) * 32768.0)
        frame = self.weights.shape[1]
        x = np.pad(x, (0, -x.size % frame)).reshape(-1, frame)
        said = [self.words[t] for t in (x @ self.weights.T + self.bias).argmax(axis=1)]
        return " ".join(w for w, before in zip(said, [None, *said]) if w is not None and w != before)


class OfflineTransport:
    """An in-process stand-in for the three HTTP services and the alert endpoint.

    It answers the service paths with the offline rules above, so the HTTP
    clients' request encoding and reply handling run without a network.
    """

    def __init__(self, speech=None, classifier=None, fact_checker=None):
        self.speech = speech or ChecksumSpeech()
        self.classifier = classifier or KeywordClassifier()
        self.fact_checker = fact_checker or KeywordFactChecker()
        self._calls = None

    def __call__(self, method: str, url: str, body: bytes | None, timeout: float) -> tuple[int, str]:
        from urllib.parse import parse_qs, urlsplit

        if self._calls is None:
            self._calls = (self.speech.connect(), self.classifier.connect(), self.fact_checker.connect())
        speech, classify, fact_check = self._calls
        parts = urlsplit(url)
        if method == "POST" and parts.path.endswith(SPEECH_PATH):
            return speech(json.loads(body)["stt_input"])
        if method == "POST" and parts.path.endswith(CLASSIFIER_PATH):
            return classify(json.loads(body)["fake_news"])
        if method == "GET" and parts.path.endswith(FACT_CHECK_PATH):
            text = parse_qs(parts.query, keep_blank_values=True).get("news_to_check", [""])[0]
            return fact_check(text)
        if method == "POST" and parts.path.endswith(ALERT_PATH):
            return 200, ""
        return 404, "not found"
