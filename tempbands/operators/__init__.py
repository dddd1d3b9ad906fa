"""DataFrame-to-DataFrame building blocks of the band queries."""
