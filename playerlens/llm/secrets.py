"""Secret scans: find token-like strings, values assigned to secret words and logins in addresses, and let a random forest remove the false positives.

The forest sees the candidate's length, how often it changes between kinds of
characters, how much of it dictionary words cover, its path and its
neighbouring words. It is trained from labelled findings. All steps are
DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of 16 or more token characters with a letter and a digit among them, but for names that a value is assigned to.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
    r"""(?![A-Za-z0-9+/_-]++=[A-Za-z0-9+/_-])(?!(?<!["'`])[A-Za-z0-9+/_-]++=["'`])"""
    r"[A-Za-z0-9+/_-]{16,}+=*+")
#: Characters looked at before and after a candidate.
BEFORE, AFTER = 48, 24
REPLACEMENT = "[SECRET]"

#: Common words of identifiers, paths and placeholders; a real secret holds few of them.
DICTIONARY = (
    "access account action admin api app article asset auth author base beta blog body book build cache call card case "
    "category change changeme channel chapter check class client code color com comment commit common config contact content "
    "core count create custom data date default demo detail dev device dist docs document domain download dummy edit email "
    "error event example fake feature file filter font form format forum free general group guide handler head help home "
    "host html http image index info item java key lang latest library license link list local log login main manager map "
    "master media member menu message method mode model module month name net network news node note number object offer "
    "open option order page param part password path photo placeholder play plugin point post prefix price private process "
    "product profile project public query read record release remote report request resource response result review root "
    "sample save script search secret section select send server service session setting shop show site size source spec "
    "start state static status step store string style submit support system table tag target task team temp template test "
    "text theme this time title token tool topic total track tree type update upload url user util value version video view "
    "web week widget window with word work world write your"
).split()
SECRET_WORDS = "access|api|auth|bearer|credential|key|pass|passphrase|passwd|password|private|pwd|secret|token"
HARMLESS_WORDS = "build|checksum|commit|digest|etag|fingerprint|guid|hash|integrity|md5|order|reference|request|revision|sha|trace|uuid|version"
SAMPLE_WORDS = "changeme|demo|dummy|example|fake|fixture|placeholder|redacted|sample|spec|test"
#: How well-known issuers begin their keys and tokens.
ISSUED_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "sk_live_", "rk_live_", "sk-", "xoxb-", "xoxp-", "eyJ", "npm_", "hf_")

#: What may follow an unquoted value: punctuation and then a blank, a quote, the next named value or the end.
_END = r"""(?=[,;.)\]}>]{0,3}(?:\s|["'`](?![A-Za-z0-9])|[&;,][A-Za-z0-9_.-]+=|\z))"""
#: An address as a value holds its secrets further in.
_ADDRESS = r"(?![A-Za-z][A-Za-z0-9+.-]*+://)"
#: Values of any length and any characters that are assigned to a secret word or stand as the password in an address, if CANDIDATE doesn't match just the same.
ASSIGNED = (
    r"""(?<=[=:]>?[ \t]{0,3}["'`]?)(?:"""  # cheap to test; the next ones look far back
    rf"""(?<=(?i:{SECRET_WORDS})s?(?:[0-9_.-][A-Za-z0-9_.-]{{0,30}})?["'`]?[ \t]{{0,3}}[=:]{{1,2}}>?[ \t]{{0,3}}["'`]?){_ADDRESS}(?:"""
    + "".join(rf"(?<={q})(?!{CANDIDATE}{q})(?:[^{q}\\\r\n]|\\.)++(?={q})|" for q in "\"'`")
    + rf"""(?![=:>"'`])(?!{CANDIDATE}{_END})\S+?{_END})"""
    + rf"""|(?<=://[^\s/:@"'`<>]{{0,64}}:)(?!{CANDIDATE}@)[^\s/@"'`<>]++(?=@))""")

FEATURES = ("issued", "length", "changes", "distinct", "digits", "upper", "symbols", "hex", "runs", "dictionary", "sample_path", "document_path",
            "near_secret", "near_harmless", "near_sample", "assigned", "quoted", "in_address", "in_login")


def _share(pattern: str, text: Column) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def _flag(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")


def _as_word(words: str) -> str:
    return f"(?<![a-z])(?:{words})s?(?![a-z])"


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows of ``candidate``, ``before``, ``after`` and ``path``; nulls count as empty."""
    candidate, before, after, path = (F.coalesce(F.col(c), F.lit("")) for c in ("candidate", "before", "after", "path"))
    small, around = F.lower(candidate), F.lower(F.regexp_replace(F.concat_ws(" ", before, after), "([a-z])([A-Z])", "$1 $2"))
    covered = F.length(small) - F.length(F.regexp_replace(small, "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    values = {
        "issued": _flag(candidate, "^(?:" + "|".join(ISSUED_PREFIXES) + ")"),
        "length": F.length(candidate).cast("double"),
        "changes": _share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])|[A-Z](?=[a-z])", candidate),
        "distinct": F.size(F.array_distinct(F.split(candidate, ""))) / F.greatest(F.length(candidate), F.lit(1)),
        "digits": _share("[0-9]", candidate),
        "upper": _share("[A-Z]", candidate),
        "symbols": _share("[^A-Za-z0-9]", candidate),
        "hex": _flag(candidate, "^[0-9a-fA-F-]+$"),
        "runs": _share("[bcdfghjklmnpqrstvwxz]{4}", small),
        "dictionary": covered / F.greatest(F.length(small), F.lit(1)),
        "sample_path": _flag(F.lower(path), SAMPLE_WORDS),
        "document_path": _flag(F.lower(path), r"docs?/|readme|\.md$|lock"),
        "near_secret": _flag(around, _as_word(SECRET_WORDS)),
        "near_harmless": _flag(around, _as_word(HARMLESS_WORDS)),
        "near_sample": _flag(around, _as_word(SAMPLE_WORDS)),
        "assigned": _flag(before, r"""[=:]\s*["'`]?$"""),
        "quoted": _flag(before, r"""["'`]$"""),
        "in_address": _flag(before, r"(?:://|www\.|/)\S*$"),
        "in_login": _flag(F.concat(F.right(before, F.lit(BEFORE)), F.left(after, F.lit(1))), "://[^ /:@]*:@$"),
    }
    return findings.select("*", *[value.cast("double").alias(f"f_{name}") for name, value in values.items()])


def _vectors(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="f_all").transform(with_features(findings))


def starter_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Labelled findings to train a first forest with, until reviewed findings of one's own exist.

    They are made up: random strings in secret-like and harmless surroundings,
    and look-alikes such as ids, digests and page names. No string is a real
    credential; all come from hashes of a row number.
    """
    pick = lambda salt, *values: F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))
    random_hex = F.sha2(F.concat(F.lit("made up "), F.col("id").cast("string")), 256)
    random_text = F.regexp_replace(F.base64(F.unhex(random_hex)), "[=]", "")
    word = lambda salt: pick(salt, *DICTIONARY)
    strings = F.array(F.left(random_hex, F.lit(40)), F.left(random_hex, F.lit(32)), F.left(random_text, F.lit(40)), F.left(random_text, F.lit(24)))
    kinds = spark.range(rows).withColumn("kind", F.pmod("id", F.lit(16))).withColumn("any", F.get(strings, F.pmod(F.xxhash64("id", F.lit("s")), F.lit(4))))
    key, filler = pick("k", "token", "secret", "api_key", "password", "access_key", "auth"), pick("f", "the of and ", "le la de ", "der die ", "x = 1; ", "", "| ")
    uuid = F.regexp_replace(F.left(random_hex, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    slug = F.concat_ws("-", word("a"), word("b"), word("c"), F.pmod("id", F.lit(999)).cast("string"))
    row = lambda candidate, before, after, path, label: F.struct(
        candidate.alias("candidate"), before.alias("before"), after.alias("after"), path.alias("path"), F.lit(label).alias("is_secret"))
    source = pick("p", "src1", "src7", "app/settings.py", "deploy/main.yml", "web")
    place = pick("g", "", "", "AWS_", "https://example.org/list?page=2&")
    secret = row(F.col("any"), F.concat(filler, place, key, pick("e", ' = "', '="', ": ", "=", ": '")), pick("a", '" ', "", "\n", "' and "), source, True)
    issued = row(F.concat(pick("i", *ISSUED_PREFIXES), F.when(F.pmod("id", F.lit(2)) == 0, F.upper(F.left(random_text, F.lit(16)))).otherwise(F.left(random_text, F.lit(30)))),
                 F.concat(filler, pick("n", "", "use ", "with ", key)), pick("o", " and", " la", "", "."), source, True)
    mark, number = pick("y", *"!$@#&?%*"), F.pmod(F.xxhash64("id", F.lit("m")), F.lit(9999)).cast("string")
    short = F.get(F.array(F.concat(F.left(random_text, F.lit(5)), mark, F.substring(random_text, 6, 6)), F.concat(F.initcap(word("b")), mark, number),
                          F.left(random_text, F.lit(10)), F.concat(F.left(random_text, F.lit(9)), mark, F.substring(random_text, 10, 2))), F.pmod(F.xxhash64("id", F.lit("l")), F.lit(4)))
    password = row(short, F.concat(filler, pick("j", "", "", "DB_", "user_"), key, pick("e", ' = "', '="', ": ", "=", ": '")), pick("a", '" ', "", "\n", "' and "), source, True)
    plain = F.translate(F.left(random_hex, (F.pmod("id", F.lit(8)) + 2).cast("int")), "0123456789abcdef", "aeioustnrlmdpbcg")
    code = F.concat(pick("c", "get_", "config.", "${", "<your-", "os.environ.", "self."), word("a"), pick("z", "()", "", "}", ">", "_name"))
    login = F.concat(filler, pick("r", "", "", "DATABASE_URL=", 'url: "', "connect to "), pick("q", "postgres", "mysql", "redis", "mongodb+srv", "amqp", "https", "ftp"), F.lit("://"),
                     pick("y", "root", "app", "", "admin", "svc"), F.lit(":"))
    host = pick("z", "@db.internal:5432/main", "@10.0.0.7/", "@localhost", "@example.net/path")
    in_login = row(F.get(F.array(short, F.col("any"), plain, F.concat(word("b"), number)), F.pmod(F.xxhash64("id", F.lit("t")), F.lit(4))), login, host, source, True)
    harmless = [
        row(F.get(F.array(plain, word("b"), F.concat_ws(" ", plain, word("b"), word("c"))), F.pmod(F.xxhash64("id", F.lit("w")), F.lit(3))),
            F.concat(filler, key, pick("e", ' = "', '="', ": ", "=", ": '")), pick("a", '" ', "", "\n", " and "), source, False),
        row(pick("x", "None", "null", "true", "false", "...", "****", "30", "3600", "{", "[", "-", "str", "String", "x"),
            F.concat(filler, key, pick("e", " = ", "=", ": ", '="')), pick("a", "", "\n", ", "), source, False),
        row(code, F.concat(filler, key, pick("e", " = ", "=", ": ", '="')), pick("a", "", "\n", ", "), source, False),
        row(F.left(random_hex, F.lit(40)), F.concat(filler, pick("h", "commit ", "sha1: ", "revision ", "checksum = ", "etag: \"")), filler, source, False),
        row(uuid, F.concat(filler, pick("u", "request ", "uuid: ", "trace=", "order ")), filler, source, False),
        row(slug, F.concat(filler, pick("w", "https://example.org/", "see /", "http://www.site.net/page/")), filler, source, False),
        row(F.concat(word("d"), F.lit("_"), key, F.lit("_"), word("g"), F.lit("123")), F.concat(filler, key, F.lit(' = "')), F.lit('"'), source, False),
        row(F.col("any"), F.concat(F.lit("example "), key, F.lit(' = "')), F.lit('" placeholder'), pick("t", "tests/test_login.py", "docs/sample.md", "fixtures/fake.json"), False),
        row(pick("b", "password", "pass", "PASSWORD", "secret", "changeme", "****", "xxx", "<password>", "${DB_PASSWORD}", "$PASS", "{password}", "your-password", "pwd"), login, host, source, False),
        row(F.col("any"), F.concat(filler, F.lit("https://example.org/list?page=2&"), pick("v", "v=", "ref=", "item=", "hash=")), pick("a", "&x=1", "", " "), source, False),
    ]
    made = F.when(F.col("kind") < 3, secret)
    made = made.when(F.col("kind") == 3, issued).when(F.col("kind") == 4, password).when(F.col("kind") == 5, in_login)
    for k, example in enumerate(harmless):
        made = made.when(F.col("kind") == 6 + k, example)
    # Kept as rows: training reads them many times, and what makes them up is long.
    return kinds.select(made.alias("made")).select("made.*").checkpoint()


def train_forest(labelled: DataFrame, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Fit the forest on findings: ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``. Rows without a label are left out.

    Raises an error if there is no labelled row.
    """
    rows = _vectors(labelled.where("is_secret is not null and candidate is not null")).select("f_all", F.col("is_secret").cast("double").alias("label")).checkpoint()
    return RandomForestClassifier(featuresCol="f_all", labelCol="label", numTrees=trees, maxDepth=depth, seed=11).fit(rows)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """One row per candidate in the whole text: id, ``text_hash``, ``start`` (characters, from 0), ``candidate``, ``before``, ``after``, ``path``.

    A token inside a longer assigned value is a candidate of its own.
    """
    return _matches(docs, CANDIDATE, id_col, text_col, path_col).union(_matches(docs, ASSIGNED, id_col, text_col, path_col))


def _matches(docs: DataFrame, pattern: str, id_col: str, text_col: str, path_col: str | None) -> DataFrame:
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), (F.col(path_col) if path_col else F.lit(None)).cast("string").alias("path"),
        F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0)).alias("candidates")).where(F.size("candidates") > 0)
    pieces = found.select("id", F.xxhash64("text").alias("text_hash"), "path", "candidates", F.split("text", pattern, -1).alias("between"))
    sides = pieces.withColumn("between", F.transform("between", lambda t: F.struct(
        F.length(t).alias("size"), F.left(t, F.lit(AFTER)).alias("head"), F.right(t, F.lit(BEFORE)).alias("tail"))))
    # The start of each candidate: all that stands before it.
    starts = F.aggregate(
        F.arrays_zip(F.slice("between", F.lit(1), F.size("candidates")).alias("gap"), F.col("candidates").alias("own")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")),
        lambda done, x: F.struct((done["at"] + x["gap"]["size"] + F.length(x["own"])).alias("at"),
                                 F.concat(done["all"], F.array(done["at"] + x["gap"]["size"])).alias("all")),
        lambda done: done["all"])
    rows = sides.select("id", "text_hash", "path", "between", starts.alias("starts"), F.posexplode("candidates").alias("k", "candidate"))
    return rows.select(
        F.col("id").alias(id_col), "text_hash", F.get("starts", "k").alias("start"), "candidate",
        F.get("between", "k")["tail"].alias("before"), F.get("between", F.col("k") + 1)["head"].alias("after"), "path")


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = "source", threshold: float = 0.5) -> DataFrame:
    """Every candidate with the forest's ``chance`` that it is a secret, and ``is_secret``.

    Documents without candidates (null and empty texts among them) give no
    row; repeated rows give their findings again. Columns other than id, text
    and path are not looked at.
    """
    scored = forest.transform(_vectors(find_candidates(docs, id_col, text_col, path_col)))
    chance = F.get(vector_to_array("probability"), F.lit(1)) if forest.numClasses > 1 else F.lit(0.0)
    return scored.select(id_col, "text_hash", "start", "candidate", "before", "after", "path", chance.alias("chance"), (chance >= threshold).alias("is_secret"))


def redact_secrets(docs: DataFrame, forest: RandomForestClassificationModel, text_col: str = "text",
                   length_col: str | None = "n_chars", path_col: str | None = "source", threshold: float = 0.5) -> DataFrame:
    """All documents, with every secret in their texts replaced by ``[SECRET]``.

    Columns stay as they are, but for the text and, if the table has it, its
    length in characters. A string found to be a secret in one place is
    replaced wherever the text repeats it; one of under 16 characters not within
    longer words.
    """
    path = F.col(path_col) if path_col else F.lit(None)
    found = (scan_secrets(docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"), path.alias("path")), forest, "id", "text", "path", threshold)
             .where("is_secret").groupBy("text_hash").agg(F.array_sort(F.collect_set("candidate")).alias("secrets")))
    # The longest first, so that a secret inside another leaves no remains.
    ordered = F.reverse(F.array_sort(F.transform("secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))
    word = lambda s: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    clean = F.aggregate(ordered, F.col("own")[text_col], lambda text, s: F.when(s["n"] < 16, F.regexp_replace(text, word(s["s"]), F.lit(REPLACEMENT)))
                        .otherwise(F.replace(text, s["s"], F.lit(REPLACEMENT))))
    # The table's own columns travel in one, so that their names can't clash with those used here.
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), F.xxhash64(text_col).alias("text_hash"))
    joined = own.join(found, "text_hash", "left").withColumn("clean", F.when(F.col("secrets").isNotNull(), clean))
    changed = {text_col: F.col("clean")}
    if length_col in docs.columns:
        changed[length_col] = F.length("clean").cast(docs.schema[length_col].dataType)
    return joined.select(*[(F.when(F.col("secrets").isNull(), F.col("own")[c]).otherwise(changed[c]) if c in changed else F.col("own")[c]).alias(c) for c in docs.columns])
