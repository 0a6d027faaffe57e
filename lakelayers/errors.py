"""Errors that callers of the library are expected to handle."""


class LakeError(Exception):
    """Base class for the library's errors."""


class ProductNotFoundError(LakeError, ValueError):
    """No readable definition file declares the requested product."""


class DefinitionError(LakeError, ValueError):
    """A product is declared, but its definition is invalid."""


class ManifestError(LakeError, ValueError):
    """An endpoint manifest cannot be processed."""


class StaleLayerError(LakeError):
    """A layer must be rebuilt because resuming from its checkpoint would give incorrect results."""


class SchemaChangeError(StaleLayerError):
    """The definition changes the data type of an existing column."""


class LostTableError(StaleLayerError):
    """A checkpoint has recorded progress, but its target table no longer exists."""
