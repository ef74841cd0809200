"""The clinic's eight standard reports for the relational and document layouts."""
