"""Secrets in documents: pattern candidates, sifted by a random forest.

A pattern finds every long run of key-like characters with a digit in it, keys
of known formats, and whatever is assigned to a name like `password`.  Most of
these are no secrets: checksums, identifiers, addresses, slugs, placeholders.
A random forest tells them apart by length, changes between kinds of
characters, how much of the value words from a dictionary cover, paths, known
formats, and the words beside it.  Everything runs as built-in expressions inside Spark.
"""

from __future__ import annotations

import functools

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MASK = "[secret]"
# Words that announce a secret, and words that announce something harmless of the same shape.
SECRET_WORDS = "token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credential"
HARMLESS_WORDS = "commit|sha\\d*|md5|hash|checksum|digest|uuid|guid|id|ref|build|version|example|sample|file|path|url|see|mail"
# Frequent parts of identifiers and addresses, for the share of a value that is ordinary words.
DICTIONARY = "example|index|page|file|data|image|user|test|http|www|com|org|html|name|list|item|mail|content|the|and|ing|tion|version|release|config|main|static|public|report|table"
# Beginnings and shapes of keys that tell their kind by themselves.
KNOWN_KEYS = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)|gh[pousr]_\w{20,}|github_pat_\w{20,}|glpat-[\w-]{16,}|xox[abprs]-[\w-]{10,}"
    r"|[rs]k_(?:live|test)_\w{16,}|sk-[\w-]{20,}|AIza[\w-]{35}|npm_\w{30,}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"
    r"|https://hooks\.[\w.]{1,40}/(?:services|workflows)/[\w/-]{20,}"
    r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-[^-]++){0,8}+-----END [A-Z ]{0,20}PRIVATE KEY-----"
)
# Values that stand where a secret would: types, placeholders, and expressions that fetch it.
PLACEHOLDERS = (
    r"(?i)^(true|false|yes|no|null|none|nil|undefined|required|optional|string|str|int|integer|bool|boolean|text|hidden|empty|invalid"
    r"|the|a|an|is|not|basic|bearer|digest|your.*|my.*|enter.*|forgot.*|change.?me|example.*|password|passwd|secret|token|[x*.#_-]+)$"
    r"|^[$%{\[(]|^[a-z_]\w*(\.[a-z_]+)*[(\[]|^[a-z_]+(\.[a-z_]+)+$"
)
_NAME = rf"(?i:{SECRET_WORDS})(?:[_-]\w{{1,20}}|s|\d)?"
_ASSIGNED = r"""["'`]?[ \t]{0,2}(?:=>|:=|[:=])[ \t]{0,2}"""
_END = r"""(?=[\s"'`<>&,;.)@]|$)"""
# The short look back comes first, as it rules out most places.
_ANNOUNCED = rf"""(?<=[:=>][ \t]{{0,2}}["'`]?)(?<={_NAME}{_ASSIGNED}["'`]?)"""
# Passwords in addresses (user:password@host) and in headers.
_IN_ADDRESS = r"(?<=:)(?<=://[\w.+%-]{0,40}:)"
_IN_HEADER = r"(?<=[cCrR] )(?<=(?i:authorization)[\"']?[ \t]{0,2}[:=][ \t]{0,2}[\"']?(?i:basic|bearer) )"
CANDIDATE = "|".join([
    rf"""{_IN_ADDRESS}[^\s"'`<>@/]+(?=@)""",
    rf"{_IN_HEADER}[\w+/.=~-]+",
    rf"""{_ANNOUNCED}(?:(?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|(?<=`)[^`\n]+(?=`)|(?<!["'`])[^\s"'`<>&=:][^\s"'`<>&]*(?<![,;.)]))""",
    rf"(?<![A-Za-z0-9_-])(?:{KNOWN_KEYS})",
    rf"(?<![\w+/.@-])(?=[\w+/.@-]{{0,200}}?\d)(?=[\w+/.@-]{{16}})(?![\w.-]{{0,60}}?{_NAME}{_ASSIGNED})[\w+/.@-]{{16,}}={{0,2}}",
])
_LEFT, _RIGHT = "\u0001", "\u0002"


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, number in the text, before (up to 40 characters), value and after (up to 20) of every candidate.

    Rows without text or candidates, or without a doc_id, give none.
    """
    plain = F.translate(F.col("text").cast("string"), _LEFT + _RIGHT, "  ")
    parts = F.split(F.regexp_replace(plain, CANDIDATE, f"{_LEFT}$0{_RIGHT}"), _LEFT)
    found = docs.where("doc_id is not null and text is not null").where(F.col("text").cast("string").rlike(CANDIDATE))
    found = found.select("doc_id", parts.alias("parts"))
    with_left = F.transform("parts", lambda part, i: F.struct(F.right(F.get("parts", i - 1), F.lit(40)).alias("before"), part.alias("here")))
    found = found.select("doc_id", F.posexplode(with_left).alias("number", "part")).where("number > 0")
    here = F.split(F.col("part.here"), _RIGHT)
    before = F.element_at(F.split(F.col("part.before"), _RIGHT), -1)
    return found.select("doc_id", "number", before.alias("before"), F.get(here, F.lit(0)).alias("value"), F.left(F.get(here, F.lit(1)), F.lit(20)).alias("after"))


def _share(value: Column, pattern: str) -> Column:
    """Share of a value's characters that the pattern matches."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.greatest(F.length(value), F.lit(1))


def features(found: DataFrame) -> DataFrame:
    """The measures the forest decides by."""
    value, before = F.col("value"), F.lower("before")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    in_place = before.rlike(r"://[^\s/@:]{0,40}:$") & F.col("after").startswith("@") | before.rlike("authorization.{1,8}(basic|bearer) $")
    # A single word or a number is a password at most, not a key: `max_tokens: 2048`.
    plain = value.rlike("^([a-z]+|[0-9.,]+)$") & ~before.rlike("pass|pwd")
    return found.withColumns({
        "f_length": F.least(F.length(value), F.lit(200)).cast("double"),
        "f_changes": F.length(kinds) / F.length(value),
        "f_digits": _share(value, "[0-9]"),
        "f_hex": _share(value, "[0-9a-fA-F]"),
        "f_words": _share(F.lower(value), DICTIONARY),
        "f_slashes": F.regexp_count(value, F.lit("/")).cast("double"),
        "f_dots": F.regexp_count(value, F.lit("[.@]")).cast("double"),
        "f_dashes": F.regexp_count(value, F.lit("[-_]")).cast("double"),
        "f_assigned": before.rlike(r"""[=:]\s*["'`]?$""").cast("double"),
        "f_secret_word": before.rlike(rf"{_NAME}\W*(is|=|:)?\W*$").cast("double"),
        "f_harmless_word": before.rlike(rf"\b({HARMLESS_WORDS})\W*$").cast("double"),
        "f_known_key": value.rlike(f"^(?:{KNOWN_KEYS})").cast("double"),
        "f_in_place": in_place.cast("double"),
        "f_placeholder": (~in_place & (plain | value.rlike(PLACEHOLDERS))).cast("double"),
        "f_quoted": F.col("after").rlike("^[\"'`]").cast("double"),
    })


FEATURES = [
    "f_length", "f_changes", "f_digits", "f_hex", "f_words", "f_slashes", "f_dots", "f_dashes", "f_assigned",
    "f_secret_word", "f_harmless_word", "f_known_key", "f_in_place", "f_placeholder", "f_quoted",
]


def labelled_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Training findings made by rule: before, value, after and label (1 for a secret).

    Keys and passwords of any length stand after words that announce them, and
    keys of known formats after any words.  Values shaped like other keys stand
    after harmless words, beside addresses, slugs, paths and version strings;
    some of these, and placeholders, stand after announcing words too.
    """
    digest = lambda salt: F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 256)
    pick = lambda salt, *options: F.element_at(F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options]), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))
    mixed = F.regexp_replace(F.base64(F.unhex(digest("m"))), "=+$", "")
    letters = F.translate(mixed, "+/", "xy")
    key_shapes = [F.left(digest("a"), F.lit(40)), F.left(digest("b"), F.lit(32)), digest("c"), F.left(mixed, F.lit(40)), F.upper(F.left(digest("d"), F.lit(40)))]
    known_keys = [F.concat(F.lit("AKIA"), F.upper(F.left(letters, F.lit(16)))), F.concat(F.lit("sk_live_"), F.left(letters, F.lit(24))),
                  F.concat(F.lit("ghp_"), F.left(letters, F.lit(36))), F.concat(F.lit("glpat-"), F.left(letters, F.lit(20))),
                  F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"), F.repeat(mixed, 4), F.lit("\n-----END PRIVATE KEY-----")),
                  F.concat(F.lit("https://hooks.example.com/services/"), F.left(letters, F.lit(9)), F.lit("/"), F.left(mixed, F.lit(24)))]
    only_letters = F.lower(F.regexp_replace(letters, "[0-9]", ""))
    passwords = [F.left(only_letters, F.lit(7)), F.left(only_letters, F.lit(12)), F.left(letters, F.lit(9)), F.concat(F.left(only_letters, F.lit(6)), F.pmod("id", F.lit(97)).cast("string")),
                 F.concat(F.left(letters, F.lit(6)), F.lit("!"), F.substring(letters, 8, 4)), F.concat_ws("-", F.left(only_letters, F.lit(5)), F.substring(only_letters, 8, 6)), F.pmod(F.xxhash64("id"), F.lit(999999)).cast("string")]
    word = pick("w", "index", "report", "release-notes", "user-guide", "image", "data", "main")
    number = F.pmod(F.xxhash64("id"), F.lit(9999)).cast("string")
    harmless = [
        F.concat(word, F.lit("."), number, F.lit("@mail.example.com")), F.concat(F.lit("www.example.com/"), word, F.lit("/"), number),
        F.concat(word, F.lit("-version-"), number, F.lit("-final")), F.concat(F.lit("/static/"), word, F.lit("/file_"), number, F.lit(".html")),
        F.concat_ws("-", F.left(digest("u"), F.lit(8)), F.substring(digest("u"), 9, 4), F.substring(digest("u"), 13, 4), F.substring(digest("u"), 17, 12)),
        F.concat(F.lit("2024-01-02T10:"), number, F.lit("-00.000")), F.repeat(number, 5),
    ]
    secret = F.concat(pick("p", "the ", "set ", "\n", "and "), pick("k", "token", "secret", "password", "api_key", "ACCESS_KEY", "auth", "Bearer", "TOKEN"), pick("s", " = \"", "=", ": ", ": '", " "))
    in_place = pick("i", "postgres://admin:", "see https://user:", "Authorization: Basic ", "'authorization': 'Bearer ")
    plain = F.concat(pick("p", "the ", "see ", "\n", "and "), pick("h", "commit", "sha256", "checksum", "uuid", "file", "build", "digest", "of", "in"), pick("s", " ", ": ", "=", " \""))
    assigned = F.concat(pick("p", "the ", "DB_", "\n", "my_"), pick("k", "password", "passwd", "pwd", "PASSWORD", "db_password", "user_pass"), pick("s", " = \"", "=", ": ", ": '", "_PROD="))
    anywhere = pick("b", plain, secret, F.lit("\n"), F.lit("we use "), F.lit("("), F.lit("key_id="))
    placeholders = ["string", "required", "None", "your-password", "os.environ[", "config.auth.value", "get_secret()", "${SECRET}", "********", "changeme", "basic", "ingredient", "santa", "2048", "100000"]
    kinds = [  # what stands before, the value, and whether it is a secret
        (secret, pick("v", *key_shapes, *known_keys), 1), (assigned, pick("v", *passwords), 1), (anywhere, pick("v", *known_keys), 1), (in_place, pick("v", *passwords), 1),
        (plain, pick("v", *key_shapes), 0), (plain, pick("v", *harmless), 0), (secret, pick("v", *harmless[:4], *placeholders), 0),
    ]
    kind = (F.pmod("id", F.lit(len(kinds))) + 1).cast("int")
    return spark.range(rows).select(
        F.element_at(F.array(*[k[0] for k in kinds]), kind).alias("before"),
        F.element_at(F.array(*[k[1] for k in kinds]), kind).alias("value"),
        F.when(F.element_at(F.array(*[k[0] for k in kinds]), kind).contains("://"), "@db.example.com").otherwise(pick("e", "\" and", " the", "\n", "' ", ", so")).alias("after"),
        F.element_at(F.array(*[F.lit(float(k[2])) for k in kinds]), kind).alias("label"),
    )


def train(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel:
    """Fit the forest on labelled findings (before, value, after, label)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="f_all", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="f_all", labelCol="label", numTrees=trees, maxDepth=depth, seed=5, probabilityCol="f_probability", rawPredictionCol="f_raw", predictionCol="f_prediction")
    return PipelineModel([assembler, forest.fit(assembler.transform(features(findings)))])


@functools.lru_cache(maxsize=2)
def _default_model(spark: SparkSession) -> PipelineModel:
    return train(labelled_findings(spark))


def find_secrets(docs: DataFrame, model: PipelineModel | None = None, threshold: float = 0.5) -> DataFrame:
    """Confirmed secrets: doc_id, number of the candidate in its text, value and score."""
    model = model or _default_model(docs.sparkSession)
    scored = model.transform(features(candidates(docs))).withColumn("score", vector_to_array("f_probability")[1])
    return scored.where(F.col("score") >= threshold).select("doc_id", "number", "value", "score")


def mask_secrets(docs: DataFrame, secrets: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents with every confirmed secret replaced by a mark; documents without any stay as they are.

    `secrets` has the column `value` and, as doc_id, what the column `key` of the documents holds.

    A short secret may be an ordinary word, so it is replaced only where it is announced.
    """
    by_doc = secrets.groupBy(F.col("doc_id").alias("_secret_doc")).agg(F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("_secret_values"))
    joined = docs.join(by_doc, docs[key] == F.col("_secret_doc"), "left")

    def mask(text: Column, value: Column) -> Column:
        announced = F.concat(F.lit(f"(?:{_ANNOUNCED}|{_IN_ADDRESS}|{_IN_HEADER})"), F.regexp_replace(value, r"([^\w\s])", r"\\$1"), F.lit(_END))
        return F.when(F.length(value) < 16, F.regexp_replace(text, announced, F.lit(MASK))).otherwise(F.replace(text, value, F.lit(MASK)))

    masked = F.aggregate("_secret_values", F.col("text"), mask)
    return joined.withColumn("text", F.coalesce(masked, "text")).select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents, with the forest's score."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
