-- Land uses by their codes.
SELECT * FROM (VALUES
    ('1', 'One & two family'), ('2', 'Multi-family walk-up'), ('3', 'Multi-family elevator'),
    ('4', 'Mixed res. & commercial'), ('5', 'Commercial & office'), ('6', 'Industrial & manufacturing'),
    ('7', 'Transportation & utility'), ('8', 'Public facilities'), ('9', 'Open space & recreation'),
    ('10', 'Parking'), ('11', 'Vacant land')
) AS names (land_use, land_use_name)
