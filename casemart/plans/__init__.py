"""Jobs built from the operators: the warehouse load, the flat and star analyses, audits and models."""
