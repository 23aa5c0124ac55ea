"""Ordered keyword rules and lookup maps, and the column expressions that apply them.

Each rule list is an ordered list of (keyword, category) pairs.  A classifier
lower-cases the text and returns the category of the first keyword contained in
it as a literal substring (so ``eth`` hits "Bethesda"); no match gives the
default.  All rules are one ``CASE WHEN`` chain over a text that is lower-cased
once: no Python runs per row.  The chain is the body of a higher-order function,
which keeps it out of the generated code.  Several chains there make methods
that the JVM does not compile.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachlens.functions.parse import bound

# Crypto keywords (53), matched case-insensitively as literal substrings of the
# entity and story text.
CRYPTO_KEYWORDS = [
    "crypto", "bitcoin", "btc", "ethereum", "eth", "blockchain", "defi",
    "nft", "exchange", "wallet", "binance", "coinbase", "bybit", "kraken",
    "protocol", "token", "web3", "dex", "cex", "uniswap", "wazirx",
    "ftx", "bitmart", "bitmex", "bitfinex", "mt.gox", "mtgox",
    "digital asset", "altcoin",
    "solana", "polygon", "metamask", "opensea", "ledger", "trezor",
    "luna", "terra", "avalanche", "cardano", "polkadot", "chainlink",
    "tether", "usdc", "usdt", "stablecoin", "rug pull", "flash loan",
    "ronin", "axie", "harmony", "nomad", "wintermute", "euler",
]

# Crypto words (12) looked for in event-database descriptions for the outside
# crypto-share series.
DESCRIPTION_CRYPTO_WORDS = [
    "crypto", "bitcoin", "blockchain", "ethereum", "defi", "nft", "wallet",
    "token", "web3", "dex", "binance", "coinbase",
]

# Method rules (42), first contained keyword wins.  "third.party" is a literal
# text with a dot, not a pattern.
METHOD_RULES = [
    ("hacked", "hacking"),
    ("hack", "hacking"),
    ("hacking", "hacking"),
    ("credential stuffing", "hacking"),
    ("brute force", "hacking"),
    ("zero-day", "hacking"),
    ("zero day", "hacking"),
    ("sql injection", "hacking"),
    ("ransomware", "malware"),
    ("malware", "malware"),
    ("virus", "malware"),
    ("spyware", "malware"),
    ("trojan", "malware"),
    ("phish", "phishing"),
    ("social engineering", "phishing"),
    ("spear", "phishing"),
    ("vishing", "phishing"),
    ("smishing", "phishing"),
    ("inside job", "insider"),
    ("insider", "insider"),
    ("employee", "insider"),
    ("poor security", "poor_security"),
    ("accidentally published", "poor_security"),
    ("misconfigur", "poor_security"),
    ("exposed", "poor_security"),
    ("oops", "poor_security"),
    ("lost device", "lost_device"),
    ("lost / stolen", "lost_device"),
    ("theft", "lost_device"),
    ("stolen", "lost_device"),
    ("unauthorized", "unauthorized_access"),
    ("smart contract", "smart_contract_exploit"),
    ("protocol exploit", "smart_contract_exploit"),
    ("flash loan", "smart_contract_exploit"),
    ("rug pull", "smart_contract_exploit"),
    ("bridge exploit", "smart_contract_exploit"),
    ("ddos", "ddos"),
    ("denial of service", "ddos"),
    ("supply chain", "supply_chain"),
    ("third.party", "supply_chain"),
    ("third-party", "supply_chain"),
    ("vendor", "supply_chain"),
]

# Sector rules (22), first contained keyword wins.
SECTOR_RULES = [
    ("web", "tech_web"),
    ("tech", "tech_web"),
    ("app", "tech_web"),
    ("healthcare", "healthcare"),
    ("health", "healthcare"),
    ("medical", "healthcare"),
    ("financial", "financial"),
    ("finance", "financial"),
    ("banking", "financial"),
    ("government", "government"),
    ("gov", "government"),
    ("military", "government"),
    ("retail", "retail"),
    ("shopping", "retail"),
    ("social", "social_media"),
    ("gaming", "gaming"),
    ("energy", "energy"),
    ("transport", "transport"),
    ("telecom", "telecom"),
    ("academic", "academic"),
    ("media", "media"),
    ("legal", "legal"),
]

# Health-notice breach types (7), first contained keyword wins, default other.
HEALTH_METHOD_RULES = [
    ("theft", "lost_device"),
    ("loss", "lost_device"),
    ("hacking", "hacking"),
    ("it incident", "hacking"),
    ("unauthorized access", "unauthorized_access"),
    ("improper disposal", "poor_security"),
    ("other", "other"),
]

# Decisive attack keywords (8) over subtype, motive and description; the first
# contained one overrides the looked-up method.
OVERRIDE_RULES = [
    ("ransomware", "malware"),
    ("phish", "phishing"),
    ("supply chain", "supply_chain"),
    ("insider", "insider"),
    ("ddos", "ddos"),
    ("smart contract", "smart_contract_exploit"),
    ("flash loan", "smart_contract_exploit"),
    ("rug pull", "smart_contract_exploit"),
]

# Event-database industry labels (19) to sectors: exact label first, then the
# first label contained in the text (case-insensitive), then the sector rules.
INDUSTRY_SECTORS = [
    ("Public Administration", "government"),
    ("Health Care and Social Assistance", "healthcare"),
    ("Health Care And Social Assistance", "healthcare"),
    ("Finance and Insurance", "financial"),
    ("Information", "tech_web"),
    ("Educational Services", "academic"),
    ("Professional, Scientific, and Technical Services", "tech_web"),
    ("Retail Trade", "retail"),
    ("Manufacturing", "other"),
    ("Transportation and Warehousing", "transport"),
    ("Arts, Entertainment, and Recreation", "media"),
    ("Utilities", "energy"),
    ("Other Services (except Public Administration)", "other"),
    ("Administrative and Support and Waste Management and Remediation Services", "other"),
    ("Wholesale Trade", "retail"),
    ("Real Estate and Rental and Leasing", "other"),
    ("Accommodation and Food Services", "retail"),
    ("Mining, Quarrying, and Oil and Gas Extraction", "energy"),
    ("Construction", "other"),
    ("Undetermined", "unknown"),
]

# Event-database subtypes (12), looked up exactly on the first listed subtype.
SUBTYPE_METHODS = [
    ("Exploitation of Application Server", "hacking"),
    ("Exploitation Of Application Server", "hacking"),
    ("Data Attack", "hacking"),
    ("External Denial of Service", "ddos"),
    ("Internal Denial of Service", "ddos"),
    ("Exploitation of End Hosts", "malware"),
    ("Message Manipulation", "phishing"),
    ("Exploitation of Sensors", "hacking"),
    ("Exploitation of Network Infrastructure", "hacking"),
    ("Exploitation of Data in Transit", "hacking"),
    ("Physical Attack", "lost_device"),
    ("Undetermined", "other"),
]

# State-notice cyberattack types (6), looked up exactly.
STATE_ATTACK_METHODS = [
    ("Ransomware", "malware"),
    ("Malware", "malware"),
    ("Phishing", "phishing"),
    ("Skimmers", "hacking"),
    ("Other", "other"),
    ("Unclear/unknown", "other"),
]

# State-notice industry types (6), looked up exactly.
STATE_INDUSTRY_SECTORS = [
    ("Finance", "financial"),
    ("Health", "healthcare"),
    ("Business", "tech_web"),
    ("Education", "academic"),
    ("Non-Profit/Charity", "other"),
    ("Government", "government"),
]

# Smart-contract exploit attack types (19), looked up exactly.
EXPLOIT_ATTACK_METHODS = [
    ("Business Logic", "smart_contract_exploit"),
    ("Price Manipulation", "smart_contract_exploit"),
    ("Access Control Flaw", "unauthorized_access"),
    ("Reentrancy", "smart_contract_exploit"),
    ("Flash Loan + Price Manipulation", "smart_contract_exploit"),
    ("Lack Of Access Control", "unauthorized_access"),
    ("Arbitrary External Call Vulnerability", "smart_contract_exploit"),
    ("Reflection Token", "smart_contract_exploit"),
    ("Flashloan Attack", "smart_contract_exploit"),
    ("Incorrect Input Validation", "smart_contract_exploit"),
    ("Precision Loss", "smart_contract_exploit"),
    ("Insufficient Validation", "smart_contract_exploit"),
    ("Oracle Manipulation", "smart_contract_exploit"),
    ("Sandwich Attack", "smart_contract_exploit"),
    ("Rug Pull", "smart_contract_exploit"),
    ("Rugpull", "smart_contract_exploit"),
    ("Integer Overflow", "smart_contract_exploit"),
    ("Governance Attack", "smart_contract_exploit"),
    ("Bridge Exploit", "smart_contract_exploit"),
]

# Brief paragraphs: sector keyword groups, applied in this order with the last
# matching group winning (default government), and method words, first wins.
BRIEF_SECTOR_GROUPS = [
    (["bank", "finance", "financial"], "financial"),
    (["hospital", "health", "medical"], "healthcare"),
    (["crypto", "bitcoin", "exchange", "wallet", "blockchain"], "financial"),
]
BRIEF_METHOD_WORDS = [
    "ransomware", "phishing", "ddos", "supply chain", "malware", "hack", "insider",
]

# Share of large-breach notices: residents-affected ranges containing any of these.
LARGE_RANGE_MARKS = ["10,000", "50,000", "100,000", "250,000", "500,000", "1,000,000", "+"]

# State-notice industry types reported as yearly shares, with their column names.
NOTICE_INDUSTRY_SHARES = [
    ("Finance", "share_finance"),
    ("Health", "share_health"),
    ("Business", "share_business"),
    ("Education", "share_education"),
    ("Non-Profit/Charity", "share_nonprofit"),
    ("Government", "share_government"),
    ("Retail", "share_retail"),
]

# The nineteen large economies whose medians form the macro series.
LARGE_ECONOMIES = [
    "United States", "China", "Japan", "Germany", "United Kingdom",
    "France", "Italy", "Canada", "South Korea", "Australia",
    "Brazil", "India", "Mexico", "Russia", "Turkey",
    "Saudi Arabia", "Indonesia", "Argentina", "South Africa",
]

# Canonical method and sector categories, in a fixed order for pivots.
METHOD_CATEGORIES = [
    "ddos", "hacking", "insider", "lost_device", "malware", "other", "phishing",
    "poor_security", "smart_contract_exploit", "supply_chain", "unauthorized_access",
    "unknown",
]
SECTOR_CATEGORIES = [
    "academic", "energy", "financial", "gaming", "government", "healthcare", "legal",
    "media", "other", "retail", "social_media", "tech_web", "telecom", "transport",
    "unknown",
]


def first_match(text: Column, rules: Sequence[tuple[str, str]], default: str | None,
                *, lowered: bool = False) -> Column:
    """Category of the first rule keyword contained in ``text`` (case-insensitive).

    ``text`` NULL gives ``default`` like any text without a match.
    """
    if not rules:
        return F.lit(default)

    def chain(low: Column) -> Column:
        expr = F
        for keyword, category in rules:
            expr = expr.when(low.contains(keyword.lower()), F.lit(category))
        return expr.otherwise(F.lit(default))

    return bound(text if lowered else F.lower(text), chain)


def exact_lookup(value: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Category whose key equals ``value`` exactly; NULL when there is none."""
    def chain(known: Column) -> Column:
        expr = F
        for key, category in pairs:
            expr = expr.when(known == F.lit(key), F.lit(category))
        return expr

    return bound(value, chain)


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when the lower-cased text contains any word; NULL text gives false."""
    def found(low: Column) -> Column:
        return reduce(or_, [low.contains(word.lower()) for word in words])

    return F.coalesce(bound(F.lower(text), found), F.lit(False))


def classify_method(text: Column) -> Column:
    """Method category by the 42 ordered rules; no match or NULL gives ``other``."""
    return first_match(text, METHOD_RULES, "other")


def classify_sector(text: Column) -> Column:
    """Sector category by the 22 ordered rules; no match or NULL gives ``other``."""
    return first_match(text, SECTOR_RULES, "other")


def crypto_flag(text: Column) -> Column:
    """True when the text mentions any of the 53 crypto keywords."""
    return contains_any(text, CRYPTO_KEYWORDS)


def industry_sector(industry: Column) -> Column:
    """Sector of an event-database industry label.

    Exact label first (whatever its case and outer spaces), then the first label contained in the text, then the
    generic sector rules.  Exact-first keeps "Other Services (except Public
    Administration)" in ``other`` instead of ``government``.
    """
    contained = first_match(industry, INDUSTRY_SECTORS, None)
    exact = exact_lookup(F.lower(F.trim(industry)), [(k.lower(), v) for k, v in INDUSTRY_SECTORS])
    return F.coalesce(exact, contained,
                      classify_sector(industry))
