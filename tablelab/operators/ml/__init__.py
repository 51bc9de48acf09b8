"""Learning: exact entropy trees and bagging as Spark jobs, library models, and evaluation."""
