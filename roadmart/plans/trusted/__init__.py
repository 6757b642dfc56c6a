"""Raw-to-trusted processing: cleaning, quarantine, data contract validation and revisions."""
