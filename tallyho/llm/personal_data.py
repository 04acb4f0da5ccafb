"""Personal data: find e-mail and IP addresses, card and phone numbers in texts, and redact them.

Fixed rules find well-formed cases. Besides, generous patterns propose further spans, which may overlap,
and boosted trees judge them by their format and by what stands before them: addresses with spelled-out
signs, numbers with unusual separators, long random keys. The trees learn from the rules' own spans,
rewritten into such forms, against ordinary numbers, digests and phrases and against all else that the
patterns propose in the documents. Their threshold is set so that nearly all they accept is personal.
Everything runs in DataFrame functions. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns in order of output. Possessive quantifiers match the same texts and never backtrack, and
#: an address can only start at the beginning of a run of its characters or where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
AT = r"(?:\x20?[\[({<]\x20?(?:at|AT)\x20?[\])}>]\x20?|\x20(?:at|AT)\x20)"
DOT = r"(?:\.|\x20?[\[({<]\x20?(?:dot|DOT|\.)\x20?[\])}>]\x20?|\x20(?:dot|DOT)\x20)"
PROPOSALS = {
    "at": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D@]*+@[^\x20\x09-\x0D]*+",
    "spelled": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++",
    "number": r"(?<![A-Za-z0-9])\+?\(?[0-9](?:[\x20()\[\]./_-]{0,3}[0-9]){6,}+",
    "key": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{20,}+",
}
#: Words that announce personal data.
CUES = r"(?i)(?:mail|phone|tel|call|card|key|token|secret|password|server|host|ip)[\x20:=\"']{0,3}$"
#: Features are whole numbers up to this one.
LARGEST = 20
#: Documents whose proposals the trees learn from at most.
TRAINING_DOCUMENTS = 10_000
PRECISION = 0.99


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str) -> Callable[[Column], Column]:
    """The condition that a span of the rule's pattern has to meet."""
    def digits(span: Column) -> Column:
        return _digits(span["match"])

    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["match"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda span: F.length(digits(span)).between(13, 19) & F.call_function("luhn_check", digits(span)),
        "phone": lambda span: F.length(digits(span)).between(9, 15),
    }[kind]


def _spans(text: str, found: str, pattern: str) -> Column:
    """Start, end, match and the character before it for every match; `found` holds the matches."""
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), F.col(found).alias("match"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string>>)")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"),
                        F.right(part["gap"], F.lit(12)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def find_spans(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns `keep`, the text as `_text`, and one array of spans per rule and per proposal."""
    patterns = PATTERNS | PROPOSALS
    df = df.select(*(df[c] for c in keep), F.coalesce(df[text], F.lit("")).alias("_text"))
    none = F.expr("cast(array() as array<string>)")
    needs = {"email": "@", "at": "@", "phone": "+"}
    df = df.withColumns({f"_{k}": F.when(F.contains("_text", F.lit(needs.get(k, ""))), F.regexp_extract_all("_text", F.lit(p), 0))
                         .otherwise(none) for k, p in patterns.items()})
    df = df.withColumns({f"_{k}": _spans("_text", f"_{k}", p) for k, p in patterns.items()})
    return df.withColumns({f"_{k}": F.filter(f"_{k}", _valid(k)) for k in PATTERNS})


def _features(span: Column) -> dict[str, Column]:
    match, digits, ten = span["match"], _digits(span["match"]), F.lit("0123456789")

    def count(pattern: str) -> Column:
        return F.regexp_count(match, F.lit(pattern))

    found = {
        "at": count("@"), "spelled": count(r"(?i)[\[({<]\x20?(?:at|dot|\.)|\x20dot\x20"),
        "dots": count(r"\."), "slashes": count("[/_]"), "marks": count(r"[\x20()-]"),
        "digits": F.length(digits), "runs": count("[0-9]++"), "upper": count("[A-Z]"), "lower": count("[a-z]"),
        "first": F.length(match) - F.length(F.ltrim(match, ten)), "last": F.length(match) - F.length(F.rtrim(match, ten)),
        "zeros": match.startswith("00"), "checksum": F.call_function("luhn_check", digits) & (F.length(digits) > 12),
        "domain": match.rlike(r"(?i)[^a-z](?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es)$"),
        "cue": span["before"].rlike(CUES), "after_space": span["before"].rlike(r"(?:^|\s)$"),
    }
    return {name: F.least(F.lit(LARGEST), F.coalesce(value.cast("int"), F.lit(0))) for name, value in found.items()}


def _judged(spans: Column) -> Column:
    """The spans with their features, so that these are computed once for all trees."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"),
                                                 s["before"].alias("before"),
                                                 *(value.alias(name) for name, value in _features(s).items())))


FEATURES = ("at", "spelled", "dots", "slashes", "marks", "digits", "runs", "upper", "lower", "first", "last", "zeros",
            "checksum", "domain", "cue", "after_space")


def hidden_forms(kind: str, match: Column) -> list[Column]:
    """Ways to write a span of the rule `kind` that no rule matches, and a made-up key."""
    name, host, digits = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1), _digits(match)
    key = F.base64(F.unhex(F.sha2(match, 256)))
    # Also with a plain name and a short host, as a corpus may hold addresses of one shape only.
    plain = F.concat(F.lit("a"), F.regexp_replace(name, "[^A-Za-z]", "")), F.substring_index(host, ".", -2)
    return {
        "email": [F.concat(who, F.lit(a), F.replace(where, F.lit("."), F.lit(d)))
                  for who, where in ((name, host), plain) for a, d in ((" (at) ", " (dot) "), ("[at]", "."), (" at ", " dot "))],
        "ip": [F.replace(match, F.lit("."), F.lit(d)) for d in ("[.]", " . ")],
        "card": [F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in "./_"],
        "phone": [F.replace(match, F.lit("+"), F.lit("00")), F.substring(match, F.lit(2), F.length(match)),
                  F.regexp_replace(F.substring(match, F.lit(2), F.length(match)), "[^0-9]+", "/")],
    }[kind] + [F.substring(key, 1, 32), F.concat(F.lit("sk_live_"), F.regexp_replace(F.substring(key, 5, 28), "[+/=]", "7"))]


def ordinary_forms(match: Column) -> list[Column]:
    """Harmless texts that the proposals match: dates, sums, fractions, years, digests, names, phrases."""
    number = F.pmod(F.xxhash64(match), F.lit(1_000_000_000))
    day = F.date_from_unix_date((number % 20_000).cast("int"))
    return [
        F.concat(day.cast("string"), F.lit(" 10:15")), F.date_format(day, "dd.MM.yyyy"), F.date_format(day, "MM/dd/yyyy"),
        F.replace(F.format_number(number * 7, 0), F.lit(","), F.lit(" ")), F.concat(F.lit("0."), number), number.cast("string"),
        F.concat(1900 + number % 60, F.lit("-"), 1960 + number % 60), F.sha1(match), F.md5(match), F.upper(F.sha1(match)),
        F.concat(F.lit("number_of_rows_in_part_"), number % 100),
        F.concat(F.lit("data/"), F.date_format(day, "yyyy/MM/dd"), F.lit("/part-0")),
        F.concat(F.lit("look at page"), number % 100, F.lit(".example.com")), F.lit("look at the dot above"),
        F.lit("look at example.com"),
    ]


@dataclass
class Trees:
    """Boosted trees of depth two. A tree is (feature, cut, low, high); low and high are leaves or stumps."""

    base: float = 0.0
    trees: list[tuple] = field(default_factory=list)
    threshold: float = math.inf

    @classmethod
    def fit(cls, cells: list[tuple[tuple[int, ...], int, int]], rounds: int = 40, rate: float = 0.4) -> Trees:
        """Fit on (features, rows, personal rows); the work depends on distinct features, not on rows."""
        rows, yes = sum(n for _, n, _ in cells), sum(k for _, _, k in cells)
        if not 0 < yes < rows:
            return cls()
        model = cls(math.log(yes / (rows - yes)))
        x, n, k = (np.array(column) for column in zip(*cells))
        total = np.full(len(cells), model.base)
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-total))
            tree = _grow(x, k - n * chance, n * chance * (1 - chance), 2, rate)
            model.trees.append(tree)
            total += [_leaf(tree, row) for row in x]
        scores, place = np.unique(total, return_inverse=True)
        seen, good = (np.cumsum(np.bincount(place, v)[::-1])[::-1] for v in (n, k))
        precise = scores[good >= PRECISION * seen]
        # Sums may be rounded otherwise where the trees are applied.
        model.threshold = float(precise[0]) - 1e-9 if len(precise) else math.inf
        return model

    def score(self, features: dict[str, Column]) -> Column:
        def value(tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            name, cut, low, high = tree
            return F.when(features[FEATURES[name]] <= cut, value(low)).otherwise(value(high))

        return sum(map(value, self.trees), F.lit(self.base))


def _leaf(tree, x: tuple[int, ...]) -> float:
    while not isinstance(tree, float):
        name, cut, low, high = tree
        tree = low if x[name] <= cut else high
    return tree


def _grow(x: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int, rate: float):
    """The tree with the best split at every level; a leaf moves the score by a damped Newton step."""
    best, split = slope.sum() ** 2 / (weight.sum() + 1) + 1e-9, None
    for name in range(len(FEATURES)) if depth else ():
        g, h = (np.cumsum(np.bincount(x[:, name], v, LARGEST + 1)) for v in (slope, weight))
        gain = (g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1))[:-1]
        if gain.max() > best:
            best, split = gain.max(), (name, int(gain.argmax()))
    if split is None:
        return float(rate * slope.sum() / (weight.sum() + 1))
    low = x[:, split[0]] <= split[1]
    return *split, *(_grow(x[side], slope[side], weight[side], depth - 1, rate) for side in (low, ~low))


def training_cases(found: DataFrame) -> DataFrame:
    """text, form and personal: each rule's span of `find_spans` in hidden and in ordinary forms.

    Every form stands alone once, and hidden ones once more behind a word that announces them.
    """
    def case(lead: str, form: Column, personal: bool) -> Column:
        return F.struct(F.concat(F.lit(lead), form).alias("text"), form.alias("form"), F.lit(personal).alias("personal"))

    def cases(kind: str) -> Column:
        return F.flatten(F.transform(f"_{kind}", lambda s: F.array(
            *(case(lead, form, True) for form in hidden_forms(kind, s["match"]) for lead in ("", "so ", "phone: ")),
            *(case(lead, form, False) for form in ordinary_forms(s["match"]) for lead in ("", "so ")))))

    return found.select(F.explode(F.concat(*map(cases, PATTERNS))).alias("case")).select("case.*")


def _outside_rules(proposals: Column) -> Column:
    rules = F.concat(*(F.col(f"_{k}") for k in PATTERNS))
    return F.filter(proposals, lambda s: ~F.exists(rules, lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"])))


def fit_trees(documents: DataFrame, text: str = "text", rows: int = TRAINING_DOCUMENTS) -> Trees:
    """Learn from at most `rows` documents, chosen by a hash of their id.

    A proposal is personal if it makes up four fifths or more of a rule's span in a hidden form. Only
    counts per combination of features reach the driver. Without any rule's span, the trees find nothing.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    found = find_spans(documents.join(F.broadcast(chosen), "doc_id"), text, [])
    proposals = F.explode(_judged(_outside_rules(F.concat(*(F.col(f"_{k}") for k in PROPOSALS))))).alias("span")
    made = find_spans(training_cases(found), "text", ["form", "personal"]).select("form", "personal", proposals)
    whole = 10 * F.length("span.match") >= 8 * F.length("form")
    cells = found.select(proposals).select("span.*", F.lit(0).alias("yes")).unionByName(
        made.where(whole).select("span.*", F.col("personal").cast("int").alias("yes"))).groupBy(*FEATURES).agg(
        F.count("*").alias("n"), F.sum("yes").alias("k")).orderBy(*FEATURES).collect()
    return Trees.fit([(tuple(r)[:-2], r.n, r.k) for r in cells])


def detect(df: DataFrame, text: str, trees: Trees, keep: list[str]) -> DataFrame:
    """`find_spans` and `_likely`: proposals that the trees accept and that touch no span of the rules."""
    found = find_spans(df, text, keep)
    if trees.threshold == math.inf:
        return found.withColumn("_likely", F.slice("_at", 1, 0))
    proposals = _judged(_outside_rules(F.concat(*(F.col(f"_{k}") for k in PROPOSALS))))
    likely = F.filter(proposals, lambda s: trees.score({k: s[k] for k in FEATURES}) >= trees.threshold)
    return found.withColumn("_likely", F.array_sort(F.transform(
        likely, lambda s: F.struct(*(s[k].alias(k) for k in ("start", "end", "match", "before"))))))


def redact(df: DataFrame, text: str, trees: Trees) -> DataFrame:
    """Replace every span found in column `text` by `[PRIVATE]`; all other columns stay. Null stays null."""
    names = [f"kept_{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*names)
    source = names[df.columns.index(text)]
    spans = F.array_sort(F.transform(F.concat(*(f"_{k}" for k in (*PATTERNS, "likely"))),
                                     lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("_text"), done["at"] + 1, span["start"] - done["at"])
        apart = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["out"], F.array(gap, F.lit("[PRIVATE]")))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
    clean = F.aggregate(spans, start, add, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(F.col("_text"), done["at"] + 1, F.length("_text"))))
    found = detect(renamed, source, trees, names)
    cleaned = F.when(F.col(source).isNotNull(), F.when(F.size(spans) > 0, clean).otherwise(F.col("_text")))
    return found.select(*(cleaned.alias(c) if n == source else F.col(n).alias(c) for n, c in zip(names, df.columns)))


def _named(kind: str) -> Callable[[Column], Column]:
    return lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"])


def report(df: DataFrame, text: str, trees: Trees) -> DataFrame:
    """doc_id, spans per rule, a digest of the rules' spans, and all spans as kind:start:end.

    Spans are ordered by kind, those of the trees (`likely`) last, then by start. A null text is empty.
    """
    def listed(*kinds: str) -> Column:
        return F.array_join(F.concat(*(F.transform(f"_{k}", _named(k)) for k in kinds)), ",")

    return detect(df, text, trees, ["doc_id"]).select(
        "doc_id", *(F.size(f"_{k}").cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(listed(*PATTERNS), 256).alias("base_sha256"), listed(*PATTERNS, "likely").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return report(documents, "text", fit_trees(documents))
