"""Parse SPDX license expressions with the shunting-yard algorithm and score them against a policy.

``WITH`` has the highest precedence, then ``AND``, then ``OR``. ``OR`` offers a choice, so it takes the more permissive
score. ``AND`` requires both licenses, so it takes the more restrictive. A ``WITH`` exception relaxes its license.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

# Permissiveness of each license family, from 0 (no reuse allowed) to 1 (unconditional reuse).
PERMISSIVENESS_BY_FAMILY = {
    **dict.fromkeys(["cc0", "unlicense", "0bsd", "public-domain"], 1.0),
    **dict.fromkeys(["mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"], 0.9),
    **dict.fromkeys(["mpl", "epl", "lgpl", "cddl"], 0.6),
    **dict.fromkeys(["gpl", "gfdl", "eupl", "cc-by-sa"], 0.4),
    "agpl": 0.3,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.1),
    "all-rights-reserved": 0.0,
}

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?)")
_EXCEPTION_BONUS = 0.2


@dataclass(frozen=True)
class LicenseExpression:
    """A parsed expression: its original text and its tokens in postfix order, with operators uppercased."""

    text: str
    postfix: tuple[str, ...]

    @property
    def licenses(self) -> list[str]:
        """The license identifiers in the expression, excluding exception identifiers."""
        token_pairs = zip(self.postfix, [*self.postfix[1:], None])
        return [
            token
            for token, next_token in token_pairs
            if token not in _PRECEDENCE and next_token != "WITH"
        ]


def parse_expression(text: str) -> LicenseExpression | None:
    """Parse the expression at the start of ``text``, ignoring trailing text. Return None if it is malformed."""
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, depth, end = True, 0, 0
    prev_tokens = ["", ""]
    while match := _TOKEN_PATTERN.match(text, end):
        token = match[1].upper() if match[1].upper() in _PRECEDENCE else match[1]
        if expects_operand:
            if (
                token in _PRECEDENCE
                or token == ")"
                or (token == "(" and prev_tokens[1] == "WITH")
            ):
                return None
            expects_operand = token == "("
            depth += expects_operand
            (operator_stack if expects_operand else output).append(token)
        elif token in _PRECEDENCE:
            # WITH applies to a single license, so it cannot follow a parenthesized group or another exception.
            if token == "WITH" and (prev_tokens[1] == ")" or prev_tokens[0] == "WITH"):
                return None
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        prev_tokens = [prev_tokens[1], token]
        end = match.end()
    if expects_operand or depth:
        return None
    return LicenseExpression(text[:end].strip(), (*output, *reversed(operator_stack)))


def normalize_license_id(identifier: str) -> str:
    """Normalize a license identifier to its label, e.g. ``GPL-3.0-or-later`` becomes ``gpl-3``."""
    return re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower(), count=1)


@dataclass(frozen=True)
class LicensePolicy:
    """Permissiveness scores by license family. Licenses from unknown families score 0."""

    families: Mapping[str, float]

    def freedom_of(self, label: str) -> float:
        """Return the permissiveness of the longest family that matches a hyphen-delimited prefix of ``label``."""
        matches = [
            family for family in self.families if f"{label}-".startswith(f"{family}-")
        ]
        return self.families[max(matches, key=len)] if matches else 0.0

    def evaluate(self, expression: LicenseExpression) -> float:
        """Return the score of the most permissive alternative that the expression allows."""
        stack: list[float] = []
        for token in expression.postfix:
            if token in _PRECEDENCE:
                right, left = stack.pop(), stack.pop()
                with_exception = left + _EXCEPTION_BONUS * (1 - left) if left else 0.0
                stack.append(
                    {
                        "OR": max(left, right),
                        "AND": min(left, right),
                        "WITH": with_exception,
                    }[token]
                )
            else:
                stack.append(self.freedom_of(normalize_license_id(token)))
        return stack[0]
