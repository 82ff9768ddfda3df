-- The keywords of each standard category as a pattern. The lowest priority that matches wins.
SELECT * FROM (VALUES
    (1, 'Prescription', 'prescript|pharmacy|medicine|drug|parenteral|antibiotic|antiparasit|parasiticide|preventive|vaccine|tab|syrup|vial'),
    (2, 'Laboratory', 'lab|blood|test|diagnost|x-ray|scan|ultra|radiograph|imag|patho|serology|hematology|radiology'),
    (3, 'Hospitalization', 'hospit|ipd|board|stay|cag|ward|kennel|surgery|procedure|soft tissue|anaesth|fluids'),
    (4, 'Consultation', 'consult|opd|visit|examin|check|review|follow'),
    (5, 'Food', 'food|diet|feed|treat|nutr|kibble|can|pet shop'),
    (6, 'Grooming', 'groom|bath|clip|spa|trim|wash|hair|nail'),
    (7, 'Others', '')
) AS rules (priority, category, pattern)
