"""Jobs that build, maintain, import and export the nested patient and room collections."""
