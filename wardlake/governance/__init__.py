"""Privacy masking for shared data, lineage logging and lineage audits."""
