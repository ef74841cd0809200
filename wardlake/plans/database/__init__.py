"""Jobs that copy the relational store to an external database."""
