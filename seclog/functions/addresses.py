"""Column expressions for IP addresses and CIDR ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftleft, split_part, substring_index, when

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV6_LIKE = r"[0-9a-f]*+:[0-9a-f]*+:[0-9a-f:]*+"
_PREFIX_BITS = r"0*(?:3[0-2]|[12]?\d)"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_ip(ip: Column) -> Column:
    """Strip the port from IPv4, pass lowercase IPv6 through, and return null for anything else."""
    host = substring_index(ip, ":", 1)
    return when(_full_match(ip, rf"{_IPV4}(?::\d+)?"), host).when(
        _full_match(ip, _IPV6_LIKE), ip
    )


def ipv4_to_int(ip: Column) -> Column:
    """Convert IPv4 to its 32-bit value, or null if it is invalid, padded or has leading zeros."""
    octets = (
        split_part(ip, lit("."), lit(index)).cast("bigint") for index in (4, 3, 2, 1)
    )
    return when(
        _full_match(ip, _IPV4),
        sum(shiftleft(octet, 8 * i) for i, octet in enumerate(octets)),
    )


def cidr_size(cidr: Column) -> Column:
    """Return the address count of an IPv4 CIDR block or bare address, or null if invalid."""
    host_bits = 32 - substring_index(cidr, "/", -1).try_cast("int")
    size = when(_full_match(cidr, _IPV4), 1).when(
        _full_match(cidr, f"{_IPV4}/{_PREFIX_BITS}"), 2**host_bits
    )
    return size.cast("bigint")


def network_address(address: Column, size: Column) -> Column:
    """Return the first address of the aligned block of ``size`` that contains ``address``."""
    return address - address % size
