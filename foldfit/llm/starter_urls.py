"""A small labelled set of synthetic URLs for training a URL model until real labels are available."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from foldfit.llm.expressions import create_literal_table

# Keywords that indicate gambling, adult, pharma, piracy, scam and tracking sites.
_BLOCKED_WORDS = """
    casino poker bets betting jackpot slots roulette lottery
    adult porn xxx escort
    pills viagra cialis steroids
    warez torrent keygen cracked replica
    payday spam scam phishing malware
    ads adserver tracker popunder clickbait
""".split()

# Keywords for benign sites, followed by neutral words that appear in both classes.
_ALLOWED_WORDS = """
    news wiki docs library museum science history recipes travel garden music health school college
    journal archive forum weather books research council nature maps sports theatre software manual
""".split()
_NEUTRAL_WORDS = (
    "best top free cheap my the daily online world city hub net live pro 24".split()
)

_SUBDOMAINS = ("", "", "www.", "m.", "blog.", "shop.")
# Domains that are reserved for documentation.
_DOMAINS = ("example.com", "example.org", "example.net", "example", "test")
_SECTIONS = ("", "/en", "/de", "/fr", "/es", "/page", "/2024")
_PATH_SUFFIXES = ("", "", "/", ".html", ".php")


def generate_synthetic_urls(
    spark: SparkSession, n_urls: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``(url, blocked)`` rows. Blocked URLs have a blocked keyword in the host or path."""
    rng = random.Random(seed)
    labels = [i % 3 == 0 for i in range(n_urls)]
    records = (
        {"url": _generate_url(rng, blocked), "blocked": blocked} for blocked in labels
    )
    return create_literal_table(spark, records, "url string, blocked boolean")


def _generate_url(rng: random.Random, blocked: bool) -> str:
    def sample_benign_word() -> str:
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(
            [random_word, rng.choice(_ALLOWED_WORDS), rng.choice(_NEUTRAL_WORDS)]
        )

    host_words = [sample_benign_word() for _ in range(rng.randint(1, 2))]
    path_words = [rng.choice([sample_benign_word(), str(rng.randrange(100_000))])]
    if blocked:
        words = host_words if rng.random() < 0.7 else path_words
        words[rng.randrange(len(words))] = rng.choice(_BLOCKED_WORDS)
    host = f"{rng.choice(_SUBDOMAINS)}{rng.choice(['-', '']).join(host_words)}"
    path = f"{rng.choice(_SECTIONS)}/{path_words[0]}{rng.choice(_PATH_SUFFIXES)}"
    return f"https://{host}.{rng.choice(_DOMAINS)}{path}"
