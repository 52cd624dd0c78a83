"""Checksum and format validators that reject false positives among pattern-matched identifiers."""

import ipaddress
import re

NON_DIGIT_PATTERN = re.compile("[^0-9]+")

# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(text: str) -> str:
    return NON_DIGIT_PATTERN.sub("", text)


def luhn(text: str) -> bool:
    """Return whether the digits in `text` pass the Luhn (mod 10) checksum."""
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + doubled_sum) % 10 == 0


def is_card(text: str) -> bool:
    return 12 <= len(extract_digits(text)) <= 19 and luhn(text)


def is_iban(text: str) -> bool:
    """Check that the IBAN equals 1 modulo 97 after moving its first four characters to the end."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return int(number) % 97 == 1


def is_french_insurance_number(text: str) -> bool:
    """Validate the two mod-97 check digits against the first thirteen digits."""
    digits = extract_digits(text)
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


def is_dni(text: str) -> bool:
    return DNI_LETTERS[int(extract_digits(text)) % 23] == text[-1]


def is_routing_number(text: str) -> bool:
    return _weighted_sum(text, (3, 7, 1) * 3) % 10 == 0


def is_nhs_number(text: str) -> bool:
    return _weighted_sum(text, range(10, 0, -1)) % 11 == 0


def is_ssn(text: str) -> bool:
    """Check a US Social Security number against never-issued ranges, as it has no check digit."""
    area, group, serial = text.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Check that no octet exceeds 255. Leading zeros are allowed."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _weighted_sum(text: str, weights) -> int:
    return sum(
        int(digit) * weight
        for digit, weight in zip(extract_digits(text), weights, strict=True)
    )
