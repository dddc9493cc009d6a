"""Revenue tables derived from the ledger: entry fees, margins, cohorts, partners and fraud."""
