"""Build-artifact archives (manifests, catalogs, run results) as tables."""
