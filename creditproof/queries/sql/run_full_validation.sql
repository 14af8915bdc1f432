WITH findings AS (
    SELECT 'DATA_QUALITY' AS module_name, * FROM {{dq_findings}}
    UNION ALL
    SELECT 'PD', test_name, segment, severity, metric_name, metric_value, threshold, rag_status
    FROM {{run_pd_validation}}
    WHERE severity IS NOT NULL
    UNION ALL
    SELECT 'LGD', 'LGD Accuracy', 'OVERALL', if(rag_status = 'RED', 2, 3), 'LGD_Bias', bias, 5, rag_status
    FROM {{lgd_accuracy_overall}}
    WHERE rag_status <> 'GREEN'
    UNION ALL
    SELECT 'EAD_CCF', 'CCF Accuracy', 'OVERALL', if(rag_status = 'RED', 2, 3), 'CCF_Bias', bias, 5, rag_status
    FROM {{ccf_accuracy}}
    WHERE rag_status <> 'GREEN'
), wording(test_name, pattern, recommendation) AS (
    VALUES
        ('Sample Size', 'Only {1:.0f} records are available, too few for reliable tests',
            'Widen the sample with further observation periods'),
        ('Missing Values', 'Column {0} is empty in {1:.1f}% of the records',
            'Trace the gaps to their source, or document why the column does not always apply'),
        ('Duplicates', '{1:.2f}% of the records repeat the key of another',
            'Keep one version of each snapshot before validating'),
        ('PD Range Check', '{1:.0f} PDs lie below the floor or above the cap',
            'Enforce the PD bounds in the systems that deliver the estimates'),
        ('Overall AUC', 'The model ranks defaulters with an AUC of only {1:.4f}',
            'Watch the ranking power closely and redevelop the model if it does not recover'),
        ('Segment AUC', 'In segment ''{0}'' the AUC is only {1:.4f}',
            'Find out why the model fails to rank this segment'),
        ('Calibration Bias', 'The default rate differs from the mean PD by {1:+.3f} percentage points',
            'Rescale the PDs to the observed default rate'),
        ('PSI Score Stability', 'In {0} the PD distribution has moved from the base year, with an index of {1:.4f}',
            'Identify the characteristics behind the shift and confirm that the model still applies'),
        ('LGD Accuracy', 'Realized LGD differs from predicted LGD by {1:+.2f} percentage points',
            'Re-examine how LGD is estimated and compare it with a challenger model'),
        ('CCF Accuracy', 'Realized CCF differs from predicted CCF by {1:+.2f} percentage points',
            'Re-examine how drawdown is estimated and compare it with a challenger model')
)
SELECT printf('F%03d', row_number() OVER (ORDER BY module_name, test_name, segment)) AS finding_id, findings.*,
    format(pattern, segment, metric_value) AS finding_text, recommendation, DATE '2026-06-30' AS finding_date
FROM findings JOIN wording USING (test_name)
