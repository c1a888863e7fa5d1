"""Validation errors raised for an extraction call before any text is read."""


class InvalidCall(ValueError):
    """Raised when an extraction call is invalid. ``status`` is the error code shown in reports."""

    status = "bad_argument"


class UnknownType(InvalidCall):
    status = "unknown_type"


class BadDictionary(InvalidCall):
    status = "bad_dictionary"


class BadPattern(InvalidCall):
    status = "bad_pattern"


class MissingName(InvalidCall):
    status = "missing_name"


class BadModel(InvalidCall):
    status = "bad_model"
