"""Operators that turn crawled text into training data: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this subpackage. Its README lists the operators and their methods.
"""
