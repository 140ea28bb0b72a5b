"""Statistical randomness tests for a single token, built as Spark SQL expression strings.

The encoding is inferred from the token's characters, and determines the alphabet that a key
generator would have sampled uniformly. Three statistics are tested against uniform sampling:

- chi-squared over the alphabet, which is high when a few symbols dominate;
- the number of runs of digits, uppercase and lowercase letters, which is low in words and names;
- the serial correlation of adjacent symbols, which is high in sequential strings.

Passing these tests is weak evidence, because they have little power on short tokens. A second
p-value therefore tests the opposite hypothesis: the probability that an ordinary identifier of the
same length looks this random. It decreases with length for a truly random token, and is the
p-value used for false discovery rate control.
"""

import string
from typing import NamedTuple

from cellmood.functions.expressions import literal, struct_of


class Encoding(NamedTuple):
    """A token encoding, defined by its alphabet and the regex used to detect it."""

    name: str
    pattern: str
    alphabet: str


_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Smallest alphabet first. Tokens with only digits or only single-case letters are treated as
# numbers or words rather than keys.
ENCODINGS = (
    Encoding("hex", "[0-9a-f]+", _DIGITS + "abcdef"),
    Encoding("hex", "[0-9A-F]+", _DIGITS + "ABCDEF"),
    Encoding("base32", "[A-Z2-7]+", _UPPER + "234567"),
    Encoding("base32", "[a-z2-7]+", _LOWER + "234567"),
    Encoding("base36", "[0-9A-Z]+", _DIGITS + _UPPER),
    Encoding("base36", "[0-9a-z]+", _DIGITS + _LOWER),
    Encoding("base62", "[0-9A-Za-z]+", _DIGITS + _UPPER + _LOWER),
    Encoding("base64", "[0-9A-Za-z+/]+", _UPPER + _LOWER + _DIGITS + "+/"),
    Encoding("base64url", "[0-9A-Za-z_-]+", _UPPER + _LOWER + _DIGITS + "-_"),
)
NOT_ENCODED = "^([0-9+/_-]+|[a-z+/_-]+|[A-Z+/_-]+)$"

# Baseline model for ordinary identifiers. The index of coincidence is that of prose (0.066)
# adjusted for 20% uppercase letters, or twice that of uniform sampling, whichever is higher.
# Transitions between digits, uppercase and lowercase letters occur at half the uniform rate.
BASELINE_COINCIDENCE = 0.045
BASELINE_EXCESS = 2.0

_RUN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


def let(bindings: dict[str, str], body: str) -> str:
    """Wrap ``body`` in SQL let-bindings, each evaluated once and visible to later bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def normal_upper_tail(z: str) -> str:
    """Build a SQL expression for the standard normal tail P(Z > ``z``), within 0.3% relative error.

    Uses the Börjesson and Sundberg (1979) approximation, which stays accurate far into the tail.
    """
    density = "exp(-z * z / 2) / sqrt(2 * pi())"
    tail_probability = f"{density} / (0.661D * abs(z) + 0.339D * sqrt(z * z + 5.51D))"
    return let({"z": z, "beyond": tail_probability}, "if(z < 0, 1 - beyond, beyond)")


def run_randomness_tests(token: str) -> str:
    """Build a SQL struct of test results for a token of three or more base64 characters.

    ``encoding``, ``chi_squared``, ``n_runs`` and ``serial_correlation`` describe the token.
    ``p_random`` combines the three tests by Fisher's method and is small for non-random tokens.
    ``p_ordinary`` is small if the token is too random to be an identifier. If no encoding matches
    the token, both ``p_ordinary`` and ``encoding`` are null.
    """
    token_bindings = {
        "code": _detect_encoding(token),
        "n": f"double(length({token}))",
        "k": "double(length(code.alphabet))",
        "symbols": f"transform(split({token}, ''), c -> double(instr(code.alphabet, c)))",
    }
    occurrences = f"n - length(replace({token}, c, ''))"
    next_symbol = "symbols[int((i + 1) % n)]"
    statistics = {
        "squares": _array_sum(
            f"transform(split(code.alphabet, ''), c -> pow({occurrences}, 2))"
        ),
        "chi": "k * squares / n - n",
        "runs": f"regexp_count({token}, {literal(_RUN)})",
        "centre": f"{_array_sum('symbols')} / n",
        "serial": "coalesce(try_divide({}, {}), 1)".format(
            _array_sum(
                f"transform(symbols, (x, i) -> (x - centre) * ({next_symbol} - centre))"
            ),
            _array_sum("transform(symbols, x -> pow(x - centre, 2))"),
        ),
    }
    # The Wilson-Hilferty cube-root transformation makes chi-squared approximately normal.
    chi_z = "(cbrt(chi / (k - 1)) - 1 + 2 / (9 * (k - 1))) / sqrt(2 / (9 * (k - 1)))"
    runs_z = "(runs - 1 - (n - 1) * code.change) / sqrt((n - 1) * code.change_variance)"
    serial_z = "(serial + 1 / (n - 1)) * sqrt(n)"
    two_sided_p = [
        f"least(2 * {normal_upper_tail(f'abs({z})')}, 1)" for z in (runs_z, serial_z)
    ]
    p_product = " * ".join([normal_upper_tail(chi_z), *two_sided_p])

    # Square roots stabilize the variance of the matching-pair and class-transition counts.
    coincidence = (
        f"greatest({literal(BASELINE_COINCIDENCE)}, {literal(BASELINE_EXCESS)} / k)"
    )
    pair_deficit_z = (
        f"2 * (sqrt({coincidence} * n * (n - 1) / 2) - sqrt((squares - n) / 2))"
    )
    expected_transitions = f"(n - 1) * code.change / {literal(BASELINE_EXCESS)}"
    transition_excess_z = f"2 * (sqrt(runs - 1) - sqrt({expected_transitions}))"

    results = {
        "encoding": "code.name",
        "chi_squared": "chi",
        "n_runs": "runs",
        "serial_correlation": "serial",
        "p_random": "exp(-surprise) * (1 + surprise + surprise * surprise / 2)",
        "p_ordinary": normal_upper_tail(
            f"({pair_deficit_z} + {transition_excess_z}) / sqrt(2)"
        ),
    }
    fisher_bindings = {"surprise": f"-ln(greatest({p_product}, 1e-300))"}
    return let(token_bindings | statistics | fisher_bindings, struct_of(results))


def benjamini_hochberg(hypotheses: str, fdr: float) -> str:
    """Build a SQL expression that filters an array by the weighted Benjamini-Hochberg procedure.

    Elements are structs with a p-value ``p`` and a positive ``weight``. The false discovery rate
    among the retained elements is at most ``fdr`` (Genovese, Roeder and Wasserman, 2006).
    """
    bindings = {
        "family": hypotheses,
        "total_weight": _array_sum("transform(family, member -> member.weight)"),
        "ranked": "sort_array(transform(family, member -> member.p / member.weight))",
        "cutoff": f"""array_max(
            filter(ranked, (q, i) -> q * total_weight <= {literal(float(fdr))} * (i + 1)))""",
    }
    return let(bindings, "filter(family, member -> member.p / member.weight <= cutoff)")


def _detect_encoding(token: str) -> str:
    cases = " ".join(
        f"WHEN {token} RLIKE {literal(f'^{encoding.pattern}$')} THEN {_class_change_moments(encoding)}"
        for encoding in ENCODINGS
    )
    return f"CASE {cases} END"


def _class_change_moments(encoding: Encoding) -> str:
    """Build a SQL struct with the encoding's class-transition probability and per-step variance.

    Both assume that characters are sampled uniformly from the alphabet.
    """
    alphabet = set(encoding.alphabet)
    char_classes = (_DIGITS, _UPPER, _LOWER, string.punctuation)
    class_probs = [len(alphabet & set(chars)) / len(alphabet) for chars in char_classes]
    p_same_class = sum(p**2 for p in class_probs)
    lag1_covariance = sum(p**3 for p in class_probs) - p_same_class**2
    fields = {
        "name": encoding.name,
        "alphabet": encoding.alphabet,
        "change": 1 - p_same_class,
        "change_variance": p_same_class * (1 - p_same_class) + 2 * lag1_covariance,
    }
    return struct_of({name: literal(value) for name, value in fields.items()})


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (so_far, term) -> so_far + term)"
