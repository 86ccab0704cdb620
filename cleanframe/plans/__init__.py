"""The layoffs workflow built from the generic operators: cleaning, analyses, audits,
profiles, upload import and the suites that write every analysis."""
